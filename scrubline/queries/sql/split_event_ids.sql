SELECT event_id, count(*) FILTER (matched) AS matching_lines,
    count(*) FILTER (NOT matched) AS retained_lines,
    min(line_id) FILTER (NOT matched) AS first_retained_line_id
FROM backlog_verdicts
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING matching_lines > 0 AND retained_lines > 0
