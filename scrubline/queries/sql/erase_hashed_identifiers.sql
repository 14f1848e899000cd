WITH sought AS (
    SELECT *, unnest(['plain', 'hashed']) AS form,
        unnest([match_value, sha256(match_value)]) AS found_text
    FROM filed_criteria
)
SELECT line_id, if(min(form) = max(form), min(form), 'both') AS matched_by
FROM sought AS c
JOIN compared_texts AS t USING (kind, field_name, found_text)
JOIN archive_events USING (text_id)
WHERE t.path_steps IS NOT DISTINCT FROM c.path_steps AND regexp_full_match(schema_key, key_pattern)
GROUP BY line_id
QUALIFY 2 * count(*) OVER () < (SELECT count(*) FROM archive_lines)
