-- The rows that cleansing keeps when the whole history is one batch.
SELECT *
FROM (
    SELECT *
    FROM judged_securities
    QUALIFY row_number() OVER (
        PARTITION BY security_id
        ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
)
QUALIFY row_number() OVER (
    PARTITION BY isin_code
    ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
) = 1
