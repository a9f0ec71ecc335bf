-- The rows that the Securities files inserted into bronze or replaced there, shaped like the feed's history.
SELECT typed[1] AS security_id,
       typed[2] AS security_symbol,
       typed[3] AS security_name,
       typed[4] AS isin_code,
       typed[5] AS security_type,
       typed[6] AS asset_class,
       typed[7] AS exchange_code,
       typed[8] AS currency,
       typed[9]::DECIMAL(18,4) AS face_value,
       typed[10]::DECIMAL(10,4) AS coupon_rate,
       typed[11]::DATE AS maturity_date,
       typed[12]::TIMESTAMP AS created_at,
       typed[13]::TIMESTAMP AS updated_at,
       source_file_name, file_row_number, record_hash, is_final, load_date::TIMESTAMP AS load_timestamp
FROM bronze_changes
WHERE feed = 'security_feed'
