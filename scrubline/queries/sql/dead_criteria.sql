SELECT criterion_id, field_name, CASE
        WHEN field_type IS NULL THEN 'unknown_field'
        WHEN if(kind = 'pojo', field_type IN ('B', 'J'), field_type <> 'J') THEN 'wrong_field_type'
        WHEN kind = 'json' THEN if(path_steps IS NULL, 'indefinite_path', NULL)
        WHEN match_value = '' THEN 'empty_value'
        WHEN match_value IS DISTINCT FROM CASE field_type
            WHEN 'S' THEN match_value
            WHEN 'I' THEN try_cast(match_value AS INT)::VARCHAR
            WHEN 'D' THEN compared_text
            WHEN 'T' THEN strftime(try_strptime(
                if(match_value >= '0001', match_value, NULL), '%Y-%m-%dT%H:%M:%S.%gZ'),
                '%Y-%m-%dT%H:%M:%S.%gZ')
        END THEN 'not_canonical'
    END AS reason
FROM filed_criteria
LEFT JOIN field_layout USING (field_name)
LEFT JOIN double_texts ON raw_text = match_value
WHERE reason IS NOT NULL
