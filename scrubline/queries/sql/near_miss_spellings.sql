SELECT criterion_id, line_id, min(found_text) AS found_text
FROM filed_criteria AS c
JOIN compared_texts AS t ON t.kind = c.kind AND t.field_name = c.field_name
    AND t.path_steps IS NOT DISTINCT FROM c.path_steps
    AND lower(nfc_normalize(trim(found_text, ' '))) = lower(nfc_normalize(trim(match_value, ' ')))
JOIN backlog_verdicts USING (text_id)
WHERE NOT matched AND regexp_full_match(schema_key, key_pattern)
GROUP BY ALL
