SELECT criterion_id, coalesce(schema_key, '') AS schema_key, CASE
        WHEN key_parts IS NULL THEN 'unreadable_key'
        WHEN key_parts[:3] = string_split(schema_criterion[6:], '/')[:3] THEN 'other_version'
        ELSE 'other_schema'
    END AS reason,
    count(DISTINCT line_id) AS line_count, min(line_id) AS first_line_id
FROM filed_criteria
JOIN payload_nodes USING (field_name, path_steps)
JOIN backlog_verdicts USING (text_id)
WHERE kind = 'json' AND text = match_value AND NOT matched
GROUP BY ALL
