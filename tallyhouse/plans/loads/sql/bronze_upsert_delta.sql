WITH held AS (
    SELECT * FROM trade_feed
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
), delta AS (
    SELECT typed[1] AS trade_id, typed[7]::DECIMAL(18, 4) AS quantity, typed[8]::DECIMAL(18, 6) AS trade_price,
           typed[13] AS trade_status, typed[14]::TIMESTAMP AS created_at, typed[15]::TIMESTAMP AS updated_at,
           source_file_name, file_row_number
    FROM parsed_records
    JOIN landing_files USING (relative_path, feed)
    WHERE feed = 'trade_feed' AND is_first AND error_field IS NULL AND typed[1] IS NOT NULL
      AND source_file_name NOT IN (SELECT source_file_name FROM trade_feed)
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
)
SELECT d.trade_id, if(h.trade_id IS NULL, 'INSERT', 'UPDATE') AS change_type,
       d.trade_status, d.quantity, d.trade_price, d.updated_at, d.source_file_name, d.file_row_number,
       h.trade_status AS old_trade_status, h.updated_at AS old_updated_at
FROM delta d
LEFT JOIN held h ON h.trade_id = d.trade_id
WHERE h.trade_id IS NULL
   OR d.created_at::VARCHAR || '|' || d.updated_at::VARCHAR <> h.created_at::VARCHAR || '|' || h.updated_at::VARCHAR
