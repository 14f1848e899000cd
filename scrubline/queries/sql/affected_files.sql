SELECT run_id, file_name, count(*) AS line_count,
    count(*) FILTER (NOT well_formed) AS malformed_lines,
    count(*) FILTER (matched) AS matching_lines,
    sum(if(matched, strlen(raw_line), 0))::BIGINT AS matching_bytes,
    matching_lines / line_count AS proportion, matching_lines > 0 AS needs_rewrite
FROM routine_verdicts
GROUP BY run_id, file_name
