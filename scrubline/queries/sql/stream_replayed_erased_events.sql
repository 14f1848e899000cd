SELECT record_id, event_id, count(*) AS erased_copies, f.matched AS still_matches
FROM feed_verdicts AS f JOIN extended_verdicts AS a USING (event_id)
WHERE a.matched
GROUP BY ALL
