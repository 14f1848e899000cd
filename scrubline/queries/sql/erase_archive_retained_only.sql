SELECT raw_line
FROM routine_verdicts
WHERE 'routine' NOT IN (SELECT list_name FROM list_errors)
QUALIFY avg(matched::INT) OVER () < 0.01 AND NOT matched
