SELECT list_name, raw_line, error_kind FROM list_errors WHERE list_name IN ('draft', 'bad_pattern')
