SELECT record_id, CASE
        WHEN filed_at <= arrived_at THEN 'blocked'
        WHEN filed_at > arrived_at THEN 'recalled'
        ELSE 'kept'
    END AS verdict,
    criterion_id
FROM feed_records LEFT JOIN filed_hits USING (text_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY filed_at, criterion_id) = 1
