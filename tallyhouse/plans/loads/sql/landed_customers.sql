-- The rows that the Customers files inserted into bronze or replaced there, shaped like the feed's history.
SELECT typed[1] AS customer_id,
       typed[2] AS customer_type,
       typed[3] AS first_name,
       typed[4] AS last_name,
       typed[5] AS organization_name,
       typed[6] AS email,
       typed[7] AS phone_number,
       typed[8] AS tax_identifier,
       typed[9] AS risk_profile,
       typed[10] AS kyc_status,
       typed[11]::TIMESTAMP AS created_at,
       typed[12]::TIMESTAMP AS updated_at,
       source_file_name, file_row_number, record_hash, is_final, load_date::TIMESTAMP AS load_timestamp
FROM bronze_changes
WHERE feed = 'customer_feed'
