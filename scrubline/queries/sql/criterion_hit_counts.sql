WITH pairs AS (
    SELECT DISTINCT criterion_id, line_id, run_id, collector_tstamp,
        count(DISTINCT criterion_id) OVER (PARTITION BY line_id) = 1 AS is_sole
    FROM filed_hits JOIN archive_events USING (text_id)
)
SELECT criterion_id, count(line_id) AS hit_lines, count(*) FILTER (is_sole) AS sole_lines,
    count(DISTINCT run_id) AS run_count, min(collector_tstamp) AS first_seen,
    max(collector_tstamp) AS last_seen
FROM filed_criteria LEFT JOIN pairs USING (criterion_id)
GROUP BY criterion_id
