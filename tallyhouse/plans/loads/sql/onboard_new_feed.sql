-- In place of feed_layouts: ticket_layout
WITH offered AS (
    SELECT typed[1] AS ticket_id, typed[2] AS book_id, typed[3] AS instrument_id, typed[4]::TIMESTAMP AS executed_at,
           typed[5]::DATE AS settles_on, typed[6] AS side, typed[7]::DECIMAL(18, 4) AS units,
           typed[8]::DECIMAL(18, 6) AS unit_price, source_file_name, file_row_number,
           md5(texts[1] || texts[7] || texts[8]) AS record_hash, landing_time::DATE AS load_date
    FROM parsed_records
    JOIN landing_files USING (relative_path, feed)
    WHERE is_first AND error_field IS NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, ticket_id ORDER BY source_file_name DESC, file_row_number DESC) = 1
), accepted AS (
    SELECT * FROM offered
    WINDOW by_day AS (PARTITION BY ticket_id ORDER BY load_date)
    QUALIFY ticket_id IS NULL OR row_number() OVER by_day = 1
        OR first_value(record_hash) OVER by_day IS NOT NULL AND record_hash <> lag(record_hash IGNORE NULLS) OVER by_day
)
SELECT * FROM accepted QUALIFY ticket_id IS NULL OR load_date = max(load_date) OVER (PARTITION BY ticket_id)
