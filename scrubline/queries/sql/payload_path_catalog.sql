SELECT field_name, key_parts[1] AS schema_vendor, key_parts[2] AS entity_name, leaf_path,
    count(*) AS leaf_count, count(text) AS string_leaves, count(DISTINCT text) AS distinct_strings,
    count(DISTINCT line_id) AS line_count
FROM archive_events JOIN payload_leaves USING (text_id)
WHERE schema_key IS NOT NULL
GROUP BY ALL
