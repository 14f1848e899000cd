SELECT coalesce(if(
        load_text >= '0001' AND load_text = strftime(load_time, '%Y-%m-%d %H:%M:%S.%g'),
        strftime(load_time, '%Y-%m-%d-%H-%M-%S'), NULL), 'unknown') AS run_id,
    count(*) AS line_count, sum(strlen(raw_line))::BIGINT AS total_bytes,
    count(*) FILTER (NOT well_formed) AS unjudged_lines
FROM (
    SELECT raw_line, well_formed, split_part(raw_line, chr(9), 3) AS load_text,
        try_strptime(load_text, '%Y-%m-%d %H:%M:%S.%g') AS load_time
    FROM extended_verdicts
    WHERE NOT matched
)
GROUP BY ALL
