SELECT reference_number, cash_transaction_id, source_file_name, file_row_number
FROM cash_feed
QUALIFY row_number() OVER (
    PARTITION BY reference_number ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
) = 1
