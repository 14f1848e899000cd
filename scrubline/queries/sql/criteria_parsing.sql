SELECT criterion_id, p.error_kind, v.kind, v.field_name, v.match_value,
    if(v.kind = 'json', v.schema_criterion, NULL) AS schema_criterion,
    if(v.kind = 'json', v.json_path, NULL) AS json_path
FROM criteria_backlog
JOIN parsed_criteria AS p USING (raw_line)
LEFT JOIN filed_criteria AS v USING (criterion_id)
