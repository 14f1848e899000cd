WITH loaded AS (
    SELECT 'archive' AS load_name, run_id, matched FROM backlog_verdicts
    UNION ALL
    SELECT 'incoming', run_id, text_id IN (SELECT text_id FROM filed_hits) FROM feed_records
)
SELECT load_name, run_id, count(*) AS lines_before, count(*) FILTER (NOT is_erased) AS lines_after,
    lines_after AS lines_stored
FROM (
    SELECT *, matched AND avg(matched::INT) OVER (PARTITION BY load_name) < 0.5 AS is_erased
    FROM loaded
)
GROUP BY ALL
