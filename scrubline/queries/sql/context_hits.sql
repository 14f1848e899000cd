SELECT criterion_id, line_id, field_name, count(*)::INT AS entities_hit,
    min(entity_index) AS first_entity_index
FROM filed_hits JOIN archive_events USING (text_id)
WHERE field_name IN ('contexts', 'derived_contexts')
GROUP BY ALL
