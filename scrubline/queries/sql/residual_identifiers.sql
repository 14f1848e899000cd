SELECT line_id, field_name, leaf_path, text AS match_value, count(*)::INT AS occurrences
FROM retained_strings
WHERE length(text) >= 8 AND text IN (SELECT c.match_value FROM filed_criteria AS c)
GROUP BY ALL
