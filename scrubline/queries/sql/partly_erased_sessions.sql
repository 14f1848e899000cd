SELECT domain_sessionid, count(*) FILTER (matched) AS matching_lines,
    count(*) FILTER (NOT matched) AS retained_lines, first_match_at, last_match_at,
    count(*) FILTER (NOT matched AND collector_tstamp < first_match_at) AS retained_before,
    count(*) FILTER (NOT matched AND collector_tstamp > last_match_at) AS retained_after
FROM (
    SELECT *, min(collector_tstamp) FILTER (matched) OVER visit AS first_match_at,
        max(collector_tstamp) FILTER (matched) OVER visit AS last_match_at
    FROM backlog_verdicts
    WHERE domain_sessionid IS NOT NULL
    WINDOW visit AS (PARTITION BY domain_sessionid)
)
GROUP BY domain_sessionid, first_match_at, last_match_at
HAVING matching_lines > 0 AND retained_lines > 0
