WITH covers AS (
    SELECT wide.criterion_id AS wide_id, narrow.criterion_id AS narrow_id,
        wide.schema_criterion = narrow.schema_criterion AS is_mutual
    FROM filed_criteria AS wide
    JOIN filed_criteria AS narrow USING (kind, field_name, json_path, match_value)
    WHERE narrow.schema_criterion GLOB wide.schema_criterion
),
redundant AS (
    SELECT narrow_id FROM covers WHERE NOT is_mutual OR wide_id < narrow_id
)
SELECT narrow_id AS criterion_id, min(wide_id) AS covered_by
FROM covers
WHERE narrow_id IN (SELECT * FROM redundant) AND wide_id NOT IN (SELECT * FROM redundant)
GROUP BY narrow_id
