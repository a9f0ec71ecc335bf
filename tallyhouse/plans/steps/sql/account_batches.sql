SELECT * EXCLUDE (source_file_name, file_row_number, load_timestamp, passes) FROM daily_accounts
