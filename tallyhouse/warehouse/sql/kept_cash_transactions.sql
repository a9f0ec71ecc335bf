-- The rows that cleansing keeps when the whole history is one batch.
SELECT *
FROM (
    SELECT *
    FROM judged_cash_transactions
    QUALIFY row_number() OVER (
        PARTITION BY cash_transaction_id
        ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
)
QUALIFY row_number() OVER (
    PARTITION BY reference_number
    ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
) = 1
