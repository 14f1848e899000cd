SELECT line_id, request_id, due_at,
    CASE
        WHEN due_at <= TIMESTAMP '2024-05-01' THEN TIMESTAMP '2024-05-01'
        WHEN due_at <= TIMESTAMP '2024-05-08' THEN TIMESTAMP '2024-05-08'
    END AS purged_at
FROM backlog_verdicts LEFT JOIN (
    SELECT text_id, request_id, make_timestamp(epoch_us(changed_at)) + INTERVAL 720 HOUR AS due_at
    FROM filed_hits JOIN current_requests USING (request_id)
    WHERE request_status = 'verified'
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY changed_at, request_id) = 1
) USING (text_id)
WHERE matched
