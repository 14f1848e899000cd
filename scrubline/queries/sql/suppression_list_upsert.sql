SELECT kind, field_name, schema_criterion, json_path, match_value, count(*) AS filings,
    make_timestamp(epoch_us(min(filed_at))) AS first_filed_at,
    make_timestamp(epoch_us(max(filed_at))) AS last_filed_at
FROM filed_criteria ANTI JOIN revoked_criteria USING (criterion_id)
GROUP BY ALL
