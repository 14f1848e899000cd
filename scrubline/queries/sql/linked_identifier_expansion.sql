WITH RECURSIVE reached AS (
    SELECT DISTINCT request_id, node, 0 AS hops
    FROM filed_criteria JOIN identity_nodes USING (field_name)
    WHERE request_id IS NOT NULL AND kind = 'pojo' AND match_value = identifier_text
    UNION
    SELECT request_id, neighbour, hops + 1
    FROM reached JOIN identity_links USING (node)
    WHERE hops < 3
)
SELECT request_id, field_name, identifier_text, min(hops) AS hops
FROM reached
JOIN (SELECT DISTINCT node, field_name, identifier_text FROM identity_nodes) USING (node)
GROUP BY ALL
