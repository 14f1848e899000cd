SELECT run_id, bool_or(is_erased) AS rewritten, count(*) AS lines_before,
    count(*) FILTER (NOT is_erased) AS lines_after,
    sum(if(is_erased, 0, strlen(raw_line)))::BIGINT AS bytes_after
FROM (SELECT *, matched AND avg(matched::INT) OVER () < 0.01 AS is_erased FROM routine_verdicts)
GROUP BY run_id
