SELECT line_id, if(min(list_name) = 'extended', 'newly_matched', 'released') AS verdict_change,
    min(criterion_id) AS criterion_id
FROM listed_hits JOIN archive_events USING (text_id)
WHERE list_name IN ('routine', 'extended')
GROUP BY line_id
HAVING count(DISTINCT list_name) = 1
