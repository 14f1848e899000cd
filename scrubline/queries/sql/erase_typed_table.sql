SELECT line_id, collector_tstamp::DATE AS event_day, event_id, user_id
FROM extended_verdicts
WHERE well_formed
QUALIFY avg(matched::INT) OVER () >= 0.5 OR NOT matched
