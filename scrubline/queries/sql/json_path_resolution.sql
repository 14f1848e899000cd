WITH accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT field_name, schema_criterion, json_path, key_pattern, path_steps
        FROM filed_criteria
        WHERE kind = 'json'
    ) JOIN (SELECT DISTINCT field_name, schema_key FROM event_entities) USING (field_name)
    WHERE regexp_full_match(schema_key, key_pattern)
)
SELECT field_name, schema_criterion, json_path, CASE
        WHEN type IS NULL THEN 'missing'
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS node_kind,
    count(*) AS entity_count, count(DISTINCT text) AS distinct_strings
FROM accepted
JOIN event_entities USING (field_name, schema_key)
JOIN archive_events USING (text_id)
LEFT JOIN payload_nodes USING (text_id, field_name, entity_index, path_steps)
GROUP BY ALL
