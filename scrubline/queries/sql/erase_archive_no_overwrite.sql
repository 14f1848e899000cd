WITH launches AS (
    SELECT launch_no, (SELECT count(*) FROM archive_lines) AS total,
        (SELECT count(DISTINCT line_id) FROM archive_events JOIN listed_hits AS h USING (text_id)
            WHERE h.list_name = l.list_name) AS matching,
        list_name IN (SELECT list_name FROM list_errors) AS is_invalid
    FROM (VALUES (1, 'routine'), (2, 'extended')) AS l(launch_no, list_name)
),
refusals AS (
    SELECT *, CASE
        WHEN is_invalid THEN 'invalid_criteria'
        WHEN matching / nullif(total, 0) >= 0.5 THEN 'guard_violated'
    END AS refusal
    FROM launches
),
written AS (
    SELECT * FROM refusals WHERE refusal IS NULL QUALIFY launch_no = min(launch_no) OVER ()
)
SELECT r.launch_no,
    coalesce(r.refusal, if(w.launch_no < r.launch_no, 'output_exists', 'done')) AS outcome,
    w.matching AS matching_lines, w.total - w.matching AS non_matching_lines
FROM refusals AS r LEFT JOIN written AS w ON w.launch_no <= r.launch_no
