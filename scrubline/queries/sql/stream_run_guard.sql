SELECT run_id, count(*) AS record_count, count(*) FILTER (matched) AS matching_records,
    matching_records / record_count AS proportion,
    if(proportion >= 0.1, 'held', 'released') AS outcome,
    if(outcome = 'held', 0, record_count - matching_records) AS published_lines
FROM feed_verdicts
GROUP BY run_id
