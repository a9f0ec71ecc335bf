SELECT source_file_name, file_row_number, quantity, passes['INVALID_QUANTITY'] AS passed
FROM judged_trades
