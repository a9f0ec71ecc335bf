SELECT feed, source_file_name, file_row_number, business_id, updated_at, record_hash, load_date
FROM bronze_changes
WHERE is_final
