-- The rows that cleansing keeps when the whole history is one batch.
SELECT *
FROM (
    SELECT *
    FROM judged_accounts
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
)
QUALIFY row_number() OVER (
    PARTITION BY account_number
    ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
) = 1
