WITH lists AS (
    SELECT list_name, count(*) - count(error_kind) AS valid_criteria,
        count(error_kind) AS invalid_criteria, (SELECT count(*) FROM archive_lines) AS total
    FROM criteria_files JOIN parsed_criteria USING (raw_line)
    GROUP BY list_name
),
found AS (
    SELECT list_name, count(DISTINCT line_id) AS hit_lines
    FROM listed_hits JOIN archive_events USING (text_id)
    GROUP BY list_name
)
SELECT list_name, valid_criteria, invalid_criteria, coalesce(hit_lines, 0) AS matching_lines,
    total - matching_lines AS non_matching_lines, matching_lines / nullif(total, 0) AS proportion,
    invalid_criteria = 0 AND coalesce(proportion < 0.01, true) AS would_run
FROM lists LEFT JOIN found USING (list_name)
