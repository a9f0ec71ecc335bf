-- The surrogate key is left out.
WITH quotes AS (
    SELECT * FROM daily_market_prices
    WHERE dq_status = 'VALID' AND load_date = (SELECT max(load_timestamp)::DATE FROM price_feed)
    QUALIFY price_date = max(price_date) OVER (PARTITION BY security_id)
)
SELECT s.security_id, effective_start_date, is_current, price_date, adjusted_close_price, price_currency, fx_rate_to_base
FROM dim_security s
LEFT JOIN quotes q ON q.security_id = s.security_id AND is_current
