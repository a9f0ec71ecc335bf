SELECT source_file_name, file_row_number, reference_number, passes['MISSING_REFERENCE_NUMBER'] AS passed
FROM judged_cash_transactions
