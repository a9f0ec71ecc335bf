SELECT source_file_name, file_row_number, trade_date, settlement_date, passes['INVALID_SETTLEMENT_DATE'] AS passed
FROM judged_trades
