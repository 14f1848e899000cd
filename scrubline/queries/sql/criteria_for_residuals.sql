WITH places AS (
    SELECT text_id, 'pojo' AS kind, field_name, '' AS schema_criterion, '' AS json_path,
        raw_text AS match_value, NULL::VARCHAR AS obstacle
    FROM event_fields
    WHERE field_type = 'S'
    UNION ALL
    SELECT text_id, 'json', field_name, regexp_replace(schema_key, '[^/]+$', '*-*-*'),
        '$' || array_to_string(
            list_transform(path_steps, lambda s:
                if(s[1] = '.', '[''' || replace(s[2:], '''', '''''') || ''']', s)), ''),
        text,
        CASE
            WHEN schema_key IS NULL THEN 'no_schema_key'
            WHEN contains(array_to_string(path_steps, ''), '''') THEN 'quote_in_member_name'
        END
    FROM payload_leaves
)
SELECT kind, field_name, schema_criterion, json_path, match_value,
    count(DISTINCT line_id) AS line_count, length(match_value) < 8 AS is_short, obstacle,
    if(obstacle IS NOT NULL, NULL, json_object(
        'schema', 'iglu:example.privacy/removal_criteria/jsonschema/1-0-0',
        'data', json_object(kind, json_merge_patch('{}', json_object(
            'fieldName', field_name, 'valueForWhichEventWillBeDeleted', match_value,
            'schemaCriterion', nullif(schema_criterion, ''), 'jsonPath', nullif(json_path, '')
        )))))::VARCHAR AS criterion_line
FROM places JOIN backlog_verdicts USING (text_id)
WHERE NOT matched AND match_value IN (SELECT match_value FROM filed_criteria)
GROUP BY kind, field_name, schema_criterion, json_path, match_value, obstacle
