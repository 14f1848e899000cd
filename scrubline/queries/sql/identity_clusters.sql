WITH RECURSIVE reached AS (
    SELECT node, node AS origin FROM identity_links GROUP BY node HAVING node = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN identity_links USING (node) WHERE origin < neighbour
)
SELECT field_name, identifier_text, cluster_label, count(*) OVER whole AS cluster_size,
    count(*) FILTER (field_name = 'user_id') OVER whole AS cluster_user_ids
FROM (
    SELECT field_name, identifier_text, min(origin) AS cluster_label
    FROM identity_nodes JOIN reached USING (node)
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY cluster_label)
