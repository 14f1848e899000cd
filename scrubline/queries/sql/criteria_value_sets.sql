SELECT kind, field_name, schema_criterion, json_path,
    names[1] AS schema_vendor, names[2] AS entity_name, names[3] AS schema_format,
    try_cast(numbers[1] AS INT) AS model, try_cast(numbers[2] AS INT) AS revision,
    try_cast(numbers[3] AS INT) AS addition,
    count(*) AS criteria_count, count(DISTINCT match_value) AS value_count
FROM (
    SELECT *, string_split(nullif(schema_criterion[6:], ''), '/') AS names,
        string_split(names[4], '-') AS numbers
    FROM filed_criteria
)
GROUP BY ALL
