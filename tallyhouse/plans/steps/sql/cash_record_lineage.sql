-- The run's own id and time are left out.
SELECT texts[1] AS cash_transaction_id, relative_path,
       split_part(relative_path, '/', -1) AS source_file_name, file_row_number,
       md5(texts[1] || texts[10] || texts[11]) AS record_hash
FROM parsed_records
WHERE feed = 'cash_feed'
