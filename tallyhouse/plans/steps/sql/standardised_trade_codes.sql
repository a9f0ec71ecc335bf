SELECT source_file_name, file_row_number, d.trade_type, d.trade_status,
       j.trade_type AS clean_trade_type, j.trade_status AS clean_trade_status
FROM trade_feed d
JOIN (SELECT DISTINCT * FROM judged_trades) j USING (source_file_name, file_row_number)
