SELECT source_file_name, file_row_number, d.security_symbol, d.isin_code, d.currency,
       j.security_symbol AS clean_security_symbol, j.isin_code AS clean_isin_code, j.currency AS clean_currency
FROM security_feed d
JOIN (SELECT DISTINCT * FROM judged_securities) j USING (source_file_name, file_row_number)
