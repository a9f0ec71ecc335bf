SELECT source_file_name, file_row_number, transaction_status, passes['INVALID_TRANSACTION_STATUS'] AS passed
FROM judged_cash_transactions
