WITH pairs AS (
    SELECT DISTINCT criterion_id, line_id, user_id
    FROM filed_hits JOIN archive_events USING (text_id)
),
top_users AS (
    SELECT criterion_id, user_id AS top_user_id
    FROM pairs
    WHERE user_id IS NOT NULL
    GROUP BY criterion_id, user_id
    QUALIFY row_number() OVER (PARTITION BY criterion_id ORDER BY count(*) DESC, user_id) = 1
)
SELECT criterion_id, count(*) AS hit_lines, count(DISTINCT user_id) AS user_ids, top_user_id,
    count(*) FILTER (user_id <> top_user_id) AS other_user_lines,
    count(*) FILTER (user_id IS NULL) AS anonymous_lines
FROM pairs JOIN top_users USING (criterion_id)
GROUP BY criterion_id, top_user_id
HAVING user_ids >= 2
