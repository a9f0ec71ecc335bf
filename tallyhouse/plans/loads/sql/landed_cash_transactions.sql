-- The rows that the CashTransactions files inserted into bronze or replaced there, shaped like the feed's history.
SELECT typed[1] AS cash_transaction_id,
       typed[2] AS account_id,
       typed[3]::TIMESTAMP AS transaction_date,
       typed[4] AS transaction_type,
       typed[5]::DECIMAL(18,4) AS amount,
       typed[6] AS currency,
       typed[7] AS reference_number,
       typed[8] AS transaction_status,
       typed[9]::DECIMAL(18,4) AS fee_amount,
       typed[10]::TIMESTAMP AS created_at,
       typed[11]::TIMESTAMP AS updated_at,
       source_file_name, file_row_number, record_hash, is_final, load_date::TIMESTAMP AS load_timestamp
FROM bronze_changes
WHERE feed = 'cash_feed'
