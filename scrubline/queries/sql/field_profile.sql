WITH counts AS (
    SELECT field_name, compared_text, count(*) AS lines
    FROM archive_events JOIN event_fields USING (text_id)
    GROUP BY ALL
)
SELECT field_name, field_position, coalesce(sum(lines), 0)::BIGINT AS filled_lines,
    count(compared_text) AS distinct_values,
    first(compared_text ORDER BY lines DESC, compared_text) AS top_value,
    coalesce(max(lines), 0) AS top_lines
FROM field_layout LEFT JOIN counts USING (field_name)
WHERE field_type NOT IN ('B', 'J')
GROUP BY ALL
