SELECT source_file_name, file_row_number, d.adjusted_close_price,
       j.adjusted_close_price AS clean_adjusted_close_price
FROM price_feed d
JOIN (SELECT DISTINCT * FROM judged_market_prices) j USING (source_file_name, file_row_number)
