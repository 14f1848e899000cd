WITH called_for AS (
    SELECT request_id, request_status, 'pojo' AS kind, 'user_id' AS field_name,
        subject.user_id AS match_value, '' AS schema_criterion, '' AS json_path
    FROM current_requests
    UNION
    SELECT request_id, request_status, 'pojo', 'domain_userid', unnest(subject.cookies), '', ''
    FROM current_requests
    UNION
    SELECT request_id, request_status, 'json', 'contexts', subject.email,
        'iglu:example.shop/account/jsonschema/*-*-*', '$.email'
    FROM current_requests
)
SELECT request_id, field_name, match_value, json_object(
    'schema', 'iglu:example.privacy/removal_criteria/jsonschema/1-0-0',
    'data', json_object(kind, json_merge_patch('{}', json_object(
        'fieldName', field_name, 'valueForWhichEventWillBeDeleted', match_value,
        'schemaCriterion', nullif(schema_criterion, ''), 'jsonPath', nullif(json_path, '')
    ))))::VARCHAR AS criterion_line
FROM called_for
ANTI JOIN filed_criteria
    USING (request_id, kind, field_name, match_value, schema_criterion, json_path)
WHERE request_status = 'verified' AND match_value <> ''
