SELECT if(matched, 'matching', 'non_matching') AS side, raw_line
FROM extended_verdicts
WHERE 'extended' NOT IN (SELECT list_name FROM list_errors)
QUALIFY avg(matched::INT) OVER () < 0.5
