SELECT schema_criterion, schema_key, regexp_full_match(schema_key, key_pattern) AS accepted,
    entity_count
FROM (SELECT DISTINCT schema_criterion, key_pattern FROM filed_criteria WHERE kind = 'json')
JOIN (
    SELECT schema_key, key_parts, count(*) AS entity_count
    FROM archive_events JOIN event_entities USING (text_id)
    GROUP BY ALL
) ON key_parts[:3] = string_split(schema_criterion[6:], '/')[:3]
