SELECT relative_path, file_row_number, typed[9]::DECIMAL(18, 4) AS face_value, typed[10]::DECIMAL(10, 4) AS coupon_rate,
       typed[11]::DATE AS maturity_date, typed[12]::TIMESTAMP AS created_at, typed[13]::TIMESTAMP AS updated_at,
       error_field
FROM parsed_records
WHERE feed = 'security_feed'
