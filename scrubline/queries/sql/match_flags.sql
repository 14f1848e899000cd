SELECT line_id, well_formed, count(*) FILTER (kind = 'pojo') > 0 AS pojo_hit,
    count(*) FILTER (kind = 'json') > 0 AS json_hit, count(kind) > 0 AS matched
FROM archive_events
LEFT JOIN (SELECT * FROM listed_hits WHERE list_name = 'extended') USING (text_id)
GROUP BY ALL
