SELECT source_name, run_id, pass_no, count(*) FILTER (matched) AS matching_lines,
    count(*) FILTER (NOT matched) AS non_matching_lines
FROM (
    SELECT 'archive' AS source_name, run_id, 1 AS pass_no, matched FROM extended_verdicts
    UNION ALL
    SELECT 'incoming', run_id, 2, matched FROM feed_verdicts
)
GROUP BY ALL
