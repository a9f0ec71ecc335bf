-- The rows that the MarketPrices files inserted into bronze or replaced there, shaped like the feed's history.
SELECT typed[1] AS price_id,
       typed[2] AS security_id,
       typed[3]::DATE AS price_date,
       typed[4]::DECIMAL(18,6) AS open_price,
       typed[5]::DECIMAL(18,6) AS high_price,
       typed[6]::DECIMAL(18,6) AS low_price,
       typed[7]::DECIMAL(18,6) AS close_price,
       typed[8]::DECIMAL(18,6) AS adjusted_close_price,
       typed[9] AS price_currency,
       typed[10]::DECIMAL(18,8) AS fx_rate_to_base,
       typed[11]::TIMESTAMP AS created_at,
       typed[12]::TIMESTAMP AS updated_at,
       source_file_name, file_row_number, record_hash, is_final, load_date::TIMESTAMP AS load_timestamp
FROM bronze_changes
WHERE feed = 'price_feed'
