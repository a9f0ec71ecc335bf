SELECT * EXCLUDE (texts, typed) FROM parsed_records WHERE bad_fields > 0
