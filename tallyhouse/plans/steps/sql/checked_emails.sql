SELECT source_file_name, file_row_number, email, passes['INVALID_EMAIL'] AS passed
FROM judged_customers
