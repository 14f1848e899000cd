-- The payload is stated by its content; its spacing, escapes and member order are free.
WITH payloads AS (
    SELECT text_id, field_name, entity_index,
        count(*) FILTER (len(path_steps) = 1)::INT AS member_count,
        max(value::VARCHAR) FILTER (path_steps = []) AS payload
    FROM payload_nodes
    GROUP BY ALL
)
SELECT line_id, field_name, entity_index,
    key_parts[1] AS schema_vendor, key_parts[2] AS entity_name, key_parts[3] AS schema_format,
    string_split(key_parts[4], '-')[1]::INT AS model,
    string_split(key_parts[4], '-')[2]::INT AS revision,
    string_split(key_parts[4], '-')[3]::INT AS addition,
    member_count, payload
FROM archive_events
JOIN event_entities USING (text_id)
LEFT JOIN payloads USING (text_id, field_name, entity_index)
