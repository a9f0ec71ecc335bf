WITH arrivals AS (
    SELECT feed, (load_timestamp::DATE - business_day)::INTEGER AS lag_days
    FROM (
        SELECT 'trade_feed' AS feed, trade_id AS id, trade_date::DATE AS business_day,
               load_timestamp, source_file_name, file_row_number
        FROM trade_feed
        UNION ALL
        SELECT 'cash_feed', cash_transaction_id, transaction_date::DATE, load_timestamp, source_file_name,
            file_row_number
        FROM cash_feed
        UNION ALL
        SELECT 'price_feed', price_id, price_date, load_timestamp, source_file_name, file_row_number FROM price_feed
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY load_timestamp, source_file_name, file_row_number) = 1
)
SELECT feed, lag_days, count(*) AS records, max(reached) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS reached FROM arrivals
    WHERE lag_days IS NOT NULL)
GROUP BY ALL
