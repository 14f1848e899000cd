SELECT field_name, identifier_text, count(*) AS estimated_lines, total_lines
FROM (SELECT *, count(*) OVER () AS total_lines FROM archive_events)
JOIN event_identifiers USING (text_id)
GROUP BY field_name, identifier_text, total_lines
HAVING 100 * estimated_lines >= total_lines
