SELECT line_id, field_count, bad_fields, first_bad_field, well_formed
FROM archive_lines JOIN checked_texts ON text_id = md5(raw_line)
