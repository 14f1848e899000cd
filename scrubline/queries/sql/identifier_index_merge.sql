SELECT field_name, identifier_text, count(*) AS line_count,
    list_sort(list(DISTINCT run_id)) AS run_ids, max(collector_tstamp) AS last_seen
FROM (
    SELECT text_id, run_id, collector_tstamp FROM archive_events
    UNION ALL
    SELECT text_id, run_id, collector_tstamp FROM feed_records
) JOIN event_identifiers USING (text_id)
GROUP BY ALL
