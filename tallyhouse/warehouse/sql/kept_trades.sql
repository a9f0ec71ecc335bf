-- The rows that cleansing keeps when the whole history is one batch.
SELECT *
FROM judged_trades
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
) = 1
