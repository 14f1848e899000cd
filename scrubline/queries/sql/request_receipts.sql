WITH filed AS (
    SELECT request_id, count(*) - count(error_kind) AS valid, count(error_kind) AS invalid
    FROM criteria_backlog JOIN parsed_criteria USING (raw_line)
    WHERE request_id IS NOT NULL
    GROUP BY request_id
),
erased AS (
    SELECT DISTINCT request_id, line_id, event_id, collector_tstamp,
        count(DISTINCT request_id) OVER (PARTITION BY line_id) > 1 AS is_shared
    FROM filed_hits JOIN archive_events USING (text_id)
)
SELECT request_id, request_status, make_timestamp(epoch_us(opened_at)) AS opened_at,
    coalesce(valid, 0) AS valid_criteria, coalesce(invalid, 0) AS invalid_criteria,
    count(line_id) AS erased_lines, count(DISTINCT event_id) AS erased_events,
    count(*) FILTER (is_shared) AS shared_lines, max(collector_tstamp) AS last_event_at
FROM current_requests FULL JOIN filed USING (request_id) LEFT JOIN erased USING (request_id)
GROUP BY ALL
