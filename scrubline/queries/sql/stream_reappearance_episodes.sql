WITH reappearances AS (
    SELECT DISTINCT request_id, record_id, collector_tstamp
    FROM feed_records JOIN filed_hits USING (text_id)
    WHERE request_id IS NOT NULL AND epoch_us(filed_at) < epoch_us(collector_tstamp)
),
gaps AS (
    SELECT *, collector_tstamp > lag(collector_tstamp) OVER (
        PARTITION BY request_id ORDER BY collector_tstamp) + INTERVAL 30 MINUTES AS follows_gap
    FROM reappearances
)
SELECT request_id, min(collector_tstamp) AS episode_start, max(collector_tstamp) AS episode_end,
    count(*) AS record_count
FROM (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY request_id ORDER BY collector_tstamp)
        AS episode
    FROM gaps
)
GROUP BY request_id, episode
