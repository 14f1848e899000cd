SELECT line_id, match_value, count(*)::INT AS occurrences, criterion_id
FROM (
    SELECT line_id, unnest(string_split_regex(raw_line, '[\t"]')) AS match_value
    FROM archive_events
    WHERE NOT well_formed
) JOIN (
    SELECT match_value, min(criterion_id) AS criterion_id FROM filed_criteria GROUP BY match_value
) USING (match_value)
WHERE length(match_value) >= 8
GROUP BY ALL
