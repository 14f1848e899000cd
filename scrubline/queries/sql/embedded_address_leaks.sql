SELECT line_id, field_name, match_value, NOT bool_or(contains(text, match_value)) AS only_encoded
FROM (SELECT * FROM retained_strings WHERE regexp_matches(text, '@|%40'))
JOIN (
    SELECT DISTINCT match_value, url_encode(match_value) AS encoded
    FROM filed_criteria
    WHERE contains(match_value, '@')
) ON contains(text, match_value) OR contains(text, encoded)
WHERE text <> match_value
GROUP BY ALL
