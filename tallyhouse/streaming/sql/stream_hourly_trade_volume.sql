SELECT security_id, window_start, count(*) AS trades,
       sum(if(trade_type = 'BUY', quantity, 0)) AS bought_quantity,
       sum(if(trade_type = 'SELL', quantity, 0)) AS sold_quantity
FROM (
    SELECT *, date_trunc('hour', trade_date) AS window_start
    FROM judged_trades
    WHERE dq_status = 'VALID' AND trade_id IS NOT NULL AND load_timestamp <= trade_date + INTERVAL 168 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY security_id, window_start, trade_id
        ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
)
GROUP BY ALL
