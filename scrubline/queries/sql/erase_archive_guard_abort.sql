WITH counts AS (
    SELECT count(*) AS total_lines,
        count(*) FILTER (text_id IN (SELECT text_id FROM listed_hits WHERE list_name = 'overbroad'))
            AS matching_lines,
        matching_lines / nullif(total_lines, 0) AS proportion
    FROM archive_events
)
SELECT if(proportion >= 0.1, 'guard_violated', 'done') AS outcome, *,
    if(proportion >= 0.1, 0, 2) AS output_folders
FROM counts
WHERE 'overbroad' NOT IN (SELECT list_name FROM list_errors)
UNION ALL
SELECT DISTINCT 'invalid_criteria', NULL, NULL, NULL, 0
FROM list_errors
WHERE list_name = 'overbroad'
