SELECT sha256(raw_line) AS line_sha256, if(matched, 'matching', 'non_matching') AS side,
    count(*) AS copies
FROM extended_verdicts
WHERE 'extended' NOT IN (SELECT list_name FROM list_errors)
    AND (SELECT avg(matched::INT) FROM extended_verdicts) < 0.34
GROUP BY ALL
