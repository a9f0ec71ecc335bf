SELECT source_file_name, file_row_number, d.brokerage_rate, d.tax_rate, d.exchange_fee,
       j.brokerage_rate AS clean_brokerage_rate, j.tax_rate AS clean_tax_rate, j.exchange_fee AS clean_exchange_fee
FROM trade_feed d
JOIN (SELECT DISTINCT * FROM judged_trades) j USING (source_file_name, file_row_number)
