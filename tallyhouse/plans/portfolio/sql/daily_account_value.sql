WITH held AS (
    SELECT account_id, day::DATE AS value_date, security_id, sum(signed_quantity) AS net_quantity
    FROM generate_series(DATE '2024-01-02', DATE '2024-06-25', INTERVAL 1 DAY) days(day)
    JOIN costed_trades ON trade_date::DATE <= day
    WHERE isodow(day) <= 5
    GROUP BY ALL
)
SELECT account_id, value_date,
       count(*) FILTER (net_quantity <> 0) AS holdings,
       count(*) FILTER (net_quantity <> 0 AND price_date IS NULL) AS unpriced_holdings,
       coalesce(sum(round(net_quantity * adjusted_close_price * fx_rate_to_base, 4)), 0) AS market_value
FROM held h
ASOF LEFT JOIN valid_market_prices p ON h.security_id = p.security_id AND value_date >= price_date
GROUP BY ALL
