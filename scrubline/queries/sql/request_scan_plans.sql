WITH live AS (
    SELECT request_id, criterion_id, field_name IN
        ('user_id', 'user_ipaddress', 'user_fingerprint', 'domain_userid', 'network_userid')
        AS is_indexed
    FROM filed_criteria JOIN field_layout USING (field_name)
    WHERE request_id IS NOT NULL AND if(kind = 'pojo',
        field_type NOT IN ('B', 'J'),
        field_type = 'J' AND path_steps[1][1] = '.'
            AND NOT list_bool_or(list_transform(path_steps, lambda s: s[1] = '[' AND len(s) > 11)))
),
hit_runs AS (
    SELECT DISTINCT criterion_id, run_id, true AS is_indexed
    FROM filed_hits JOIN archive_events USING (text_id)
)
SELECT request_id, list_sort(list_distinct(list(run_id))) AS run_ids,
    bool_or(NOT is_indexed) AS needs_full_scan
FROM live LEFT JOIN hit_runs USING (criterion_id, is_indexed)
GROUP BY request_id
