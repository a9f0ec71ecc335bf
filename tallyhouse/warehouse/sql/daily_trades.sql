-- The rows that cleansing keeps when each load day is a batch of its own.
SELECT *
FROM judged_trades
QUALIFY row_number() OVER (
    PARTITION BY load_date, trade_id
    ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
) = 1
