WITH inputs AS (
    SELECT 'archive' AS input_directory, md5(raw_line) AS text_id FROM archive_lines
    UNION ALL
    SELECT 'incoming', md5(raw_line) FROM incoming_lines
),
counts AS (
    SELECT config_id, count(i.text_id) AS total, count(h.text_id) AS matching
    FROM job_configs
    LEFT JOIN inputs AS i USING (input_directory)
    LEFT JOIN (SELECT DISTINCT list_name, text_id FROM listed_hits) AS h
        ON h.list_name = removal_criteria AND h.text_id = i.text_id
    GROUP BY config_id
),
launches AS (
    SELECT *, try_cast(maximum_matching_proportion AS DOUBLE) AS maximum, CASE
        WHEN (removal_criteria <> '' AND input_directory <> ''
            AND non_matching_output_directory <> ''
            AND isfinite(maximum) AND regexp_full_match(maximum_matching_proportion,
                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) IS NOT true
            THEN 'bad_arguments'
        WHEN removal_criteria IN (
            SELECT list_name FROM list_errors WHERE error_kind = 'bad_schema_criterion')
            THEN 'bad_schema_criterion'
        WHEN removal_criteria IN (SELECT list_name FROM list_errors) THEN 'invalid_criteria'
        WHEN matching / nullif(total, 0) >= maximum THEN 'guard_violated'
        WHEN matching_output_directory = non_matching_output_directory THEN 'output_exists'
        ELSE 'done'
    END AS outcome
    FROM job_configs JOIN counts USING (config_id)
)
SELECT config_id, outcome,
    if(outcome = 'done' AND matching_output_directory <> '', matching, NULL) AS matching_written,
    if(outcome = 'done', total - matching, NULL) AS non_matching_written
FROM launches
