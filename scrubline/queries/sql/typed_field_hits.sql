SELECT criterion_id, line_id, field_name, raw_text
FROM listed_hits JOIN archive_events USING (text_id) JOIN field_layout USING (field_name)
WHERE list_name = 'extended' AND field_type IN ('I', 'D', 'T')
