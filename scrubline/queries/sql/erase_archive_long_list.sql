SELECT sha256(raw_line) AS line_sha256, if(matched, 'matching', 'non_matching') AS side,
    count(*) AS copies
FROM backlog_verdicts
WHERE (SELECT avg(matched::INT) FROM backlog_verdicts) < 0.5
GROUP BY ALL
