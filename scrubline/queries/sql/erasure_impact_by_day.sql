SELECT collector_tstamp::DATE AS event_day, app_id, count(*) AS line_count,
    count(*) FILTER (matched) AS erased_lines, count(DISTINCT domain_userid) AS visitors,
    visitors - count(DISTINCT domain_userid) FILTER (NOT matched) AS visitors_lost,
    if(bool_or(amount IS NULL), NULL, sum(amount)) AS erased_revenue
FROM (
    SELECT *, try_cast(if(matched, coalesce(tr_total, '0'), '0') AS DECIMAL(38, 2)) AS amount
    FROM backlog_verdicts
)
WHERE well_formed
GROUP BY event_day, app_id
