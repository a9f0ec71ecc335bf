SELECT business_id AS account_id, load_date, if(turn = 1 OR business_id IS NULL, 'INSERT', 'UPDATE') AS change_type,
       source_file_name, file_row_number
FROM bronze_changes
WHERE feed = 'account_feed'
