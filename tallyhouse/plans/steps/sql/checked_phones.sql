SELECT source_file_name, file_row_number, phone_number, passes['INVALID_PHONE'] AS passed
FROM judged_customers
