SELECT line_id, bool_and(is_revoked) AS restored,
    min(criterion_id) FILTER (NOT is_revoked) AS blocking_criterion_id
FROM (SELECT *, criterion_id IN (SELECT * FROM revoked_criteria) AS is_revoked FROM filed_hits)
JOIN archive_events USING (text_id)
GROUP BY line_id
HAVING bool_or(is_revoked)
