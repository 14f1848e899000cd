SELECT criterion_id, line_id, field_name
FROM filed_hits JOIN archive_events USING (text_id) JOIN field_layout USING (field_name)
WHERE field_type = 'S'
