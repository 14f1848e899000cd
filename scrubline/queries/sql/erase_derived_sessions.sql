SELECT domain_sessionid, count(*) FILTER (NOT matched) AS line_count,
    min(collector_tstamp) FILTER (NOT matched) AS started_at,
    max(collector_tstamp) FILTER (NOT matched) AS ended_at,
    coalesce(list_sort(list(DISTINCT user_id) FILTER (NOT matched AND user_id IS NOT NULL)), [])
        AS user_ids,
    bool_or(matched) AS corrected
FROM backlog_verdicts
WHERE domain_sessionid IS NOT NULL
GROUP BY domain_sessionid
HAVING line_count > 0
