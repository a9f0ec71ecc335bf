-- The rows that the Accounts files inserted into bronze or replaced there, shaped like the feed's history.
SELECT typed[1] AS account_id,
       typed[2] AS customer_id,
       typed[3] AS account_number,
       typed[4] AS account_type,
       typed[5] AS account_status,
       typed[6] AS base_currency,
       typed[7]::DATE AS opened_date,
       typed[8]::DATE AS closed_date,
       typed[9] AS advisor_code,
       typed[10]::TIMESTAMP AS created_at,
       typed[11]::TIMESTAMP AS updated_at,
       source_file_name, file_row_number, record_hash, is_final, load_date::TIMESTAMP AS load_timestamp
FROM bronze_changes
WHERE feed = 'account_feed'
