-- Common table expressions for the statements in this folder. Each starts at the left margin.

-- The fields of an event line in order; a suffix gives the type of those that are not strings.
field_layout AS (
    SELECT (place - 1)::INT AS field_position, split_part(entry, ':', 1) AS field_name,
        coalesce(nullif(split_part(entry, ':', 2), ''), 'S') AS field_type
    FROM unnest(regexp_extract_all('
        app_id platform etl_tstamp:T collector_tstamp:T dvce_created_tstamp:T event event_id
        txn_id:I name_tracker v_tracker v_collector v_etl user_id user_ipaddress user_fingerprint
        domain_userid domain_sessionidx:I network_userid geo_country geo_region geo_city
        geo_zipcode geo_latitude:D geo_longitude:D geo_region_name ip_isp ip_organization ip_domain
        ip_netspeed page_url page_title page_referrer page_urlscheme page_urlhost page_urlport:I
        page_urlpath page_urlquery page_urlfragment refr_urlscheme refr_urlhost refr_urlport:I
        refr_urlpath refr_urlquery refr_urlfragment refr_medium refr_source refr_term mkt_medium
        mkt_source mkt_term mkt_content mkt_campaign contexts:J se_category se_action se_label
        se_property se_value:D unstruct_event:J tr_orderid tr_affiliation tr_total:D tr_tax:D
        tr_shipping:D tr_city tr_state tr_country ti_orderid ti_sku ti_name ti_category ti_price:D
        ti_quantity:I pp_xoffset_min:I pp_xoffset_max:I pp_yoffset_min:I pp_yoffset_max:I useragent
        br_name br_family br_version br_type br_renderengine br_lang br_features_pdf:B
        br_features_flash:B br_features_java:B br_features_director:B br_features_quicktime:B
        br_features_realplayer:B br_features_windowsmedia:B br_features_gears:B
        br_features_silverlight:B br_cookies:B br_colordepth br_viewwidth:I br_viewheight:I os_name
        os_family os_manufacturer os_timezone dvce_type dvce_ismobile:B dvce_screenwidth:I
        dvce_screenheight:I doc_charset doc_width:I doc_height:I tr_currency tr_total_base:D
        tr_tax_base:D tr_shipping_base:D ti_currency ti_price_base:D base_currency geo_timezone
        mkt_clickid mkt_network etl_tags dvce_sent_tstamp:T refr_domain_userid refr_dvce_tstamp:T
        derived_contexts:J domain_sessionid derived_tstamp:T event_vendor event_name event_format
        event_version event_fingerprint true_tstamp:T', '\S+')) WITH ORDINALITY AS t(entry, place)
),

-- Everything about a line follows from its text, so each different text is looked at once.
event_texts AS (
    SELECT md5(raw_line) AS text_id, string_split(raw_line, chr(9)) AS pieces
    FROM (SELECT raw_line FROM archive_lines UNION SELECT raw_line FROM incoming_lines)
),

criterion_texts AS (
    SELECT md5(raw_line) AS text_id, raw_line
    FROM (SELECT raw_line FROM criteria_backlog UNION SELECT raw_line FROM criteria_files)
),

-- The non-empty fields of the lines of full width.
filled_fields AS (
    SELECT text_id, field_position, field_name, field_type, raw_text
    FROM (
        SELECT text_id, unnest(pieces) AS raw_text, unnest(range(131))::INT AS field_position
        FROM event_texts
        WHERE len(pieces) = 131
    ) JOIN field_layout USING (field_position)
    WHERE raw_text <> ''
),

-- DuckDB's parser also takes trailing commas, NaN and Infinity, which are not JSON.
json_documents AS (
    SELECT * FROM (
        SELECT text_id, field_name, raw_text FROM filled_fields WHERE field_type = 'J'
        UNION ALL
        SELECT text_id, '', raw_line FROM criterion_texts
    )
    WHERE json_valid(raw_text) AND NOT regexp_matches(
        regexp_replace(raw_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
),

-- Of repeated members only the last is kept.
json_children AS (
    SELECT text_id, field_name, t.id, t.parent, t.key, t.type, t.value
    FROM json_documents, json_tree(try_cast(raw_text AS JSON)) AS t
    QUALIFY t.id = max(t.id) OVER (PARTITION BY text_id, field_name, t.parent, t.key)
),

-- Every node with the steps from the root to it: '.name' for a member and '[n]' for an element.
json_nodes AS (
    SELECT text_id, field_name, id, []::VARCHAR[] AS steps, type, value
    FROM json_children
    WHERE parent IS NULL
    UNION ALL
    SELECT c.text_id, c.field_name, c.id,
        list_append(p.steps, if(p.type = 'ARRAY', '[' || c.key || ']', '.' || c.key)),
        c.type, c.value
    FROM json_nodes AS p
    JOIN json_children AS c
        ON (c.text_id, c.field_name, c.parent) = (p.text_id, p.field_name, p.id)
),

checked_fields AS (
    SELECT f.*, coalesce(CASE field_type
        WHEN 'S' THEN true
        WHEN 'B' THEN f.raw_text IN ('0', '1')
        WHEN 'I' THEN regexp_full_match(f.raw_text, '[+-]?[0-9]+')
            AND try_cast(f.raw_text AS INT) IS NOT NULL
        WHEN 'D' THEN regexp_full_match(
                f.raw_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(f.raw_text AS DOUBLE))
        WHEN 'T' THEN f.raw_text >= '0001' AND f.raw_text
            = strftime(try_strptime(f.raw_text, '%Y-%m-%d %H:%M:%S.%g'), '%Y-%m-%d %H:%M:%S.%g')
        ELSE d.text_id IS NOT NULL
    END, false) AS fits
    FROM filled_fields AS f LEFT JOIN json_documents AS d USING (text_id, field_name)
),

checked_texts AS (
    SELECT text_id, len(pieces)::INT AS field_count,
        if(len(pieces) = 131, coalesce(misfits, 0), NULL)::INT AS bad_fields, first_bad_field,
        len(pieces) = 131 AND misfits IS NULL AS well_formed
    FROM event_texts LEFT JOIN (
        SELECT text_id, count(*) AS misfits, arg_min(field_name, field_position) AS first_bad_field
        FROM checked_fields
        WHERE NOT fits
        GROUP BY text_id
    ) USING (text_id)
),

criterion_members AS (
    SELECT text_id,
        bool_or(steps = [] AND type = 'OBJECT') AS is_object,
        max(text) FILTER (steps = ['.schema']) AS declared,
        max(steps[2][2:]) FILTER (
            steps IN (['.data', '.pojo'], ['.data', '.json']) AND type = 'OBJECT') AS kind,
        map_from_entries(list((steps[2][2:] || steps[3], text)) FILTER (
            len(steps) = 3 AND steps[:2] IN (['.data', '.pojo'], ['.data', '.json']))) AS strings
    FROM (SELECT *, if(type = 'VARCHAR', value ->> '$', NULL) AS text FROM json_nodes)
    WHERE field_name = ''
    GROUP BY text_id
),

parsed_criteria AS (
    SELECT raw_line, kind,
        strings[kind || '.fieldName'] AS field_name,
        strings[kind || '.valueForWhichEventWillBeDeleted'] AS match_value,
        if(kind = 'json', strings['json.schemaCriterion'], '') AS schema_criterion,
        if(kind = 'json', strings['json.jsonPath'], '') AS json_path,
        CASE
            WHEN is_object IS NOT true THEN 'not_json_object'
            WHEN declared IS DISTINCT FROM 'iglu:example.privacy/removal_criteria/jsonschema/1-0-0'
                THEN 'wrong_schema'
            WHEN kind IS NULL THEN 'no_variant'
            WHEN field_name || match_value || schema_criterion || json_path IS NULL
                THEN 'bad_member'
            WHEN kind = 'json' AND NOT regexp_full_match(schema_criterion,
                'iglu:[\w.-]+/[\w-]+/[\w-]+/([1-9]\d{0,8}|\*)(-(0|[1-9]\d{0,8}|\*)){2}')
                THEN 'bad_schema_criterion'
        END AS error_kind,
        replace(replace(schema_criterion, '.', '\.'), '*', '\d+') AS key_pattern,
        if(regexp_full_match(json_path, '\$(\.[\w-]+|\[''[^'']*''\]|\[\d+\])*'), list_transform(
            regexp_extract_all(json_path, '\.[\w-]+|\[''[^'']*''\]|\[\d+\]'),
            lambda s: if(s[:2] = '[''', '.' || s[3:-3], regexp_replace(s, '^\[0+(\d)', '[\1'))),
            NULL) AS path_steps
    FROM criterion_texts LEFT JOIN criterion_members USING (text_id)
),

filed_criteria AS (
    SELECT * FROM criteria_backlog JOIN parsed_criteria USING (raw_line) WHERE error_kind IS NULL
),

listed_criteria AS (
    SELECT * FROM criteria_files JOIN parsed_criteria USING (raw_line) WHERE error_kind IS NULL
),

-- The compared text of each number in a double field or in a criterion.
double_texts AS (
    SELECT raw_text, if(signbit(number), '-', '') || CASE
        WHEN number = 0 OR abs(number) >= 1e-3 AND abs(number) < 1e7 THEN printed
        ELSE digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E' || exponent
    END AS compared_text
    FROM (
        SELECT raw_text, try_cast(raw_text AS DOUBLE) AS number, abs(number)::VARCHAR AS printed,
            replace(split_part(printed, 'e', 1), '.', '') AS padded, trim(padded, '0') AS digits,
            coalesce(try_cast(split_part(printed, 'e', 2) AS INT),
                instr(printed, '.') - 2 - len(padded) + len(ltrim(padded, '0'))) AS exponent
        FROM (
            SELECT raw_text FROM filled_fields WHERE field_type = 'D'
            UNION SELECT match_value FROM parsed_criteria
        )
    )
    WHERE isfinite(number)
),

-- The non-empty fields of the well-formed lines.
event_fields AS (
    SELECT f.* EXCLUDE (fits), CASE field_type
        WHEN 'S' THEN raw_text
        WHEN 'I' THEN try_cast(raw_text AS INT)::VARCHAR
        WHEN 'D' THEN d.compared_text
        WHEN 'T' THEN replace(raw_text, ' ', 'T') || 'Z'
    END AS compared_text
    FROM checked_fields AS f
    LEFT JOIN double_texts AS d USING (raw_text)
    WHERE text_id IN (SELECT text_id FROM checked_texts WHERE well_formed)
),

event_columns AS (
    SELECT text_id, well_formed, given[1] AS app_id,
        try_cast(given[4] AS TIMESTAMP) AS collector_tstamp, given[7] AS event_id,
        given[13] AS user_id, given[16] AS domain_userid, given[18] AS network_userid,
        given[62] AS tr_total, given[124] AS domain_sessionid
    FROM (
        SELECT *, if(well_formed, list_transform(pieces, lambda p: nullif(p, '')), NULL) AS given
        FROM event_texts JOIN checked_texts USING (text_id)
    )
),

event_entities AS (
    SELECT e.text_id, e.field_name, e.steps AS entity_steps,
        coalesce(try_cast(e.steps[2][2:-2] AS INT), 0) AS entity_index,
        k.value ->> '$' AS schema_key,
        string_split(schema_key[6:], '/') AS key_parts
    FROM json_nodes AS e
    LEFT JOIN (
        SELECT * FROM json_nodes
        WHERE type = 'VARCHAR' AND regexp_full_match(value ->> '$',
            'iglu:[\w.-]+/[\w-]+/[\w-]+/[1-9]\d{0,8}(-(0|[1-9]\d{0,8})){2}')
    ) AS k ON k.text_id = e.text_id AND k.field_name = e.field_name
        AND k.steps = list_append(e.steps, '.schema')
    WHERE e.type = 'OBJECT' AND e.steps[1] = '.data' AND e.field_name <> ''
        AND (len(e.steps) = 1 OR len(e.steps) = 2 AND e.steps[2][1] = '[')
        AND e.text_id IN (SELECT text_id FROM checked_texts WHERE well_formed)
),

-- The payload of each entity, with empty path_steps, and all nodes inside it.
payload_nodes AS (
    SELECT e.*, n.steps[len(entity_steps) + 2:] AS path_steps, n.type, n.value,
        if(n.type = 'VARCHAR', n.value ->> '$', NULL) AS text
    FROM event_entities AS e JOIN json_nodes AS n USING (text_id, field_name)
    WHERE n.steps[:len(entity_steps) + 1] = list_append(entity_steps, '.data')
        AND if(path_steps = [], n.type = 'OBJECT', path_steps[1][1] = '.')
),

payload_leaves AS (
    SELECT *, '$' || array_to_string(
        list_transform(path_steps, lambda s: if(s[1] = '[', '[*]', s)), '') AS leaf_path
    FROM payload_nodes
    WHERE type NOT IN ('OBJECT', 'ARRAY')
),

-- The texts that a criterion may be compared with, and where they stand.
compared_texts AS (
    SELECT text_id, 'pojo' AS kind, field_name, NULL::VARCHAR[] AS path_steps,
        NULL::INT AS entity_index, '' AS schema_key, compared_text AS found_text, raw_text
    FROM event_fields
    UNION ALL
    SELECT text_id, 'json', field_name, path_steps, entity_index, schema_key, text, NULL
    FROM payload_nodes
),

-- One row per text of a criterion and field, or entity, that it hits.
text_hits AS (
    SELECT c.raw_line AS criterion_line, t.text_id, t.entity_index, t.schema_key, t.raw_text
    FROM parsed_criteria AS c
    JOIN compared_texts AS t ON t.kind = c.kind AND t.field_name = c.field_name
        AND t.found_text = c.match_value AND t.path_steps IS NOT DISTINCT FROM c.path_steps
    WHERE if(c.error_kind IS NULL, regexp_full_match(t.schema_key, c.key_pattern), false)
),

archive_events AS (
    SELECT * FROM archive_lines JOIN event_columns ON text_id = md5(raw_line)
),

feed_records AS (
    SELECT * FROM (SELECT DISTINCT * FROM incoming_lines)
    JOIN event_columns ON text_id = md5(raw_line)
),

filed_hits AS (
    SELECT c.* EXCLUDE (raw_line), h.*
    FROM filed_criteria AS c JOIN text_hits AS h ON criterion_line = c.raw_line
),

listed_hits AS (
    SELECT c.* EXCLUDE (raw_line), h.*
    FROM listed_criteria AS c JOIN text_hits AS h ON criterion_line = c.raw_line
),

backlog_verdicts AS (
    SELECT *, text_id IN (SELECT text_id FROM filed_hits) AS matched FROM archive_events
),

extended_texts AS (
    SELECT text_id FROM listed_hits WHERE list_name = 'extended'
),

extended_verdicts AS (
    SELECT *, text_id IN (SELECT * FROM extended_texts) AS matched FROM archive_events
),

feed_verdicts AS (
    SELECT *, text_id IN (SELECT * FROM extended_texts) AS matched FROM feed_records
),

routine_verdicts AS (
    SELECT *, text_id IN (SELECT text_id FROM listed_hits WHERE list_name = 'routine') AS matched
    FROM archive_events
),

list_errors AS (
    SELECT list_name, raw_line, error_kind
    FROM criteria_files JOIN parsed_criteria USING (raw_line)
    WHERE error_kind IS NOT NULL
),

-- The string fields and string leaves of the lines that the backlog retains.
retained_strings AS (
    SELECT line_id, field_name, leaf_path, text
    FROM backlog_verdicts JOIN (
        SELECT text_id, field_name, '' AS leaf_path, raw_text AS text
        FROM event_fields
        WHERE field_type = 'S'
        UNION ALL
        SELECT text_id, field_name, leaf_path, text FROM payload_leaves
    ) USING (text_id)
    WHERE NOT matched
),

current_requests AS (
    SELECT *, min(changed_at) OVER (PARTITION BY request_id) AS opened_at
    FROM request_changes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1
),

revoked_criteria AS (
    SELECT criterion_id
    FROM criteria_backlog JOIN current_requests USING (request_id)
    WHERE request_status IN ('withdrawn', 'rejected')
),

event_identifiers AS (
    SELECT text_id, field_name, raw_text AS identifier_text
    FROM event_fields
    WHERE field_name IN
        ('user_id', 'user_ipaddress', 'user_fingerprint', 'domain_userid', 'network_userid')
),

identity_nodes AS (
    SELECT *, field_name || ':' || identifier_text AS node
    FROM event_identifiers
    WHERE field_name IN ('user_id', 'domain_userid', 'network_userid')
        AND node NOT IN ('user_id:undefined', 'user_id:null')
        AND text_id IN (SELECT md5(raw_line) FROM archive_lines)
),

-- Every identifier is linked to itself too.
identity_links AS (
    SELECT DISTINCT a.node, b.node AS neighbour
    FROM identity_nodes AS a JOIN identity_nodes AS b USING (text_id)
)
