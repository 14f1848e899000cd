SELECT criterion_id, line_id, arg_min(schema_key, entity_index) AS schema_key
FROM filed_hits JOIN archive_events USING (text_id)
WHERE field_name = 'unstruct_event'
GROUP BY ALL
