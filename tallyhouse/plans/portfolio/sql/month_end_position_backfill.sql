WITH held AS (
    SELECT last_day(month) AS position_date, account_id, security_id, sum(signed_quantity) AS net_quantity
    FROM generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) months(month)
    JOIN costed_trades ON trade_date::DATE <= last_day(month)
    GROUP BY ALL
)
SELECT h.*, price_date, coalesce(adjusted_close_price, 0) AS market_price,
       coalesce(round(net_quantity * adjusted_close_price * fx_rate_to_base, 4), 0)::DECIMAL(38, 4) AS market_value
FROM held h
ASOF LEFT JOIN valid_market_prices p ON h.security_id = p.security_id AND position_date >= price_date
