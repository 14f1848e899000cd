SELECT line_id, run_id, criterion_id, make_timestamp(epoch_us(filed_at)) AS due_since
FROM archive_events JOIN filed_hits USING (text_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY filed_at, criterion_id) = 1
