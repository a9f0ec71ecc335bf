SELECT price_id, load_timestamp::DATE AS load_date, source_file_name, file_row_number
FROM price_feed
QUALIFY row_number() OVER (
    PARTITION BY price_id, load_date ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
) = 1
