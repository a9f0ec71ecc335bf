-- The rows that the Trades files inserted into bronze or replaced there, shaped like the feed's history.
SELECT typed[1] AS trade_id,
       typed[2] AS account_id,
       typed[3] AS security_id,
       typed[4]::TIMESTAMP AS trade_date,
       typed[5]::DATE AS settlement_date,
       typed[6] AS trade_type,
       typed[7]::DECIMAL(18,4) AS quantity,
       typed[8]::DECIMAL(18,6) AS trade_price,
       typed[9]::DECIMAL(10,6) AS brokerage_rate,
       typed[10]::DECIMAL(10,6) AS tax_rate,
       typed[11]::DECIMAL(18,4) AS exchange_fee,
       typed[12] AS trade_currency,
       typed[13] AS trade_status,
       typed[14]::TIMESTAMP AS created_at,
       typed[15]::TIMESTAMP AS updated_at,
       source_file_name, file_row_number, record_hash, is_final, load_date::TIMESTAMP AS load_timestamp
FROM bronze_changes
WHERE feed = 'trade_feed'
