SELECT date_trunc('hour', collector_tstamp) AS window_start, count(*) AS record_count,
    count(*) FILTER (matched) AS matching_records,
    count(*) FILTER (epoch_us(arrived_at) > epoch_us(collector_tstamp + INTERVAL 24 HOURS))
        AS late_records,
    matching_records / record_count AS proportion, proportion >= 0.1 AS alert
FROM feed_verdicts
WHERE collector_tstamp IS NOT NULL
GROUP BY window_start
