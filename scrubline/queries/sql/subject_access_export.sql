SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY collector_tstamp NULLS LAST, raw_line)
        AS event_no,
    raw_line, count(DISTINCT line_id) AS copies
FROM filed_hits JOIN current_requests USING (request_id) JOIN archive_events USING (text_id)
WHERE request_status = 'verified'
GROUP BY request_id, raw_line, collector_tstamp
