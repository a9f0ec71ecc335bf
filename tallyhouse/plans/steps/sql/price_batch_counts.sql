SELECT load_date, (SELECT count(*) FROM price_feed WHERE load_timestamp::DATE = load_date) AS rows_processed,
       count(*) FILTER (dq_status = 'VALID') AS rows_inserted, count(*) FILTER (dq_status = 'REJECTED') AS rows_failed
FROM daily_market_prices
GROUP BY load_date
