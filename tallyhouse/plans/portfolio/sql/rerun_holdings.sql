-- The holdings as the first run sees them (before the day's load) and as the second does.
WITH runs(run_no, sees_before) AS (
    VALUES (1, TIMESTAMP '2024-06-25'), (2, TIMESTAMP 'infinity')
), seen_trades AS (
    SELECT * FROM runs JOIN judged_trades ON load_timestamp < sees_before
    QUALIFY dq_status = 'VALID' AND row_number() OVER (
        PARTITION BY run_no, trade_id ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
), newest_prices AS (
    SELECT * FROM runs JOIN judged_market_prices ON load_timestamp < sees_before
    QUALIFY row_number() OVER (
        PARTITION BY run_no, price_id ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
), seen_prices AS (
    SELECT * FROM newest_prices
    QUALIFY dq_status = 'VALID' AND row_number() OVER (
        PARTITION BY run_no, security_id, price_date
        ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
), quotes AS (
    SELECT * FROM seen_prices QUALIFY price_date = max(price_date) OVER (PARTITION BY run_no, security_id)
)
SELECT (run_no, account_id) AS portfolio, run_no, account_id, security_id,
       sum(if(trade_type = 'BUY', quantity, 0)) AS bought,
       sum(if(trade_type = 'SELL', quantity, 0)) AS sold,
       sum(if(trade_type = 'BUY', round(quantity::DECIMAL(38, 4) * trade_price, 4), 0)) AS paid,
       adjusted_close_price, fx_rate_to_base, price_currency
FROM seen_trades
LEFT JOIN quotes USING (run_no, security_id)
GROUP BY ALL
