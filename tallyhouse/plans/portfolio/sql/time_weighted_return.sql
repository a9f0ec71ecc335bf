WITH quotes AS (
    SELECT security_id, adjusted_close_price AS price,
           if(price_date = min(price_date) OVER (PARTITION BY security_id), DATE '0001-01-01', price_date) AS since
    FROM valid_market_prices
    WHERE price_date <= DATE '2024-06-25'
), trade_days AS (
    SELECT *, if(trade_type = 'BUY', quantity, -quantity)::DECIMAL(38, 4) AS change,
           unnest(generate_series(trade_date::DATE, DATE '2024-06-25', INTERVAL 1 DAY))::DATE AS day
    FROM valid_trades
    WHERE trade_status = 'COMPLETED' AND trade_date::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-06-25'
), days AS (
    SELECT account_id, trade_currency, day, count(*) FILTER (day = trade_date::DATE) AS trades,
           sum(change * price) AS worth,
           sum(if(day = trade_date::DATE AND change > 0, change * trade_price, 0)) AS purchases,
           sum(if(day = trade_date::DATE AND change < 0, -change * trade_price, 0)) AS sales
    FROM trade_days t
    ASOF JOIN quotes q ON q.security_id = t.security_id AND day >= since
    GROUP BY account_id, trade_currency, day
), chained AS (
    SELECT *, coalesce(lag(worth) OVER (PARTITION BY account_id, trade_currency ORDER BY day), 0) + purchases AS opening,
           CASE WHEN opening > 0 AND worth + sales > 0 THEN (worth + sales) / opening END AS factor
    FROM days
)
SELECT account_id, trade_currency, sum(trades)::BIGINT AS trades, count(factor)::INTEGER AS invested_days,
       product(factor) AS growth_factor, geomean(factor) AS daily_factor
FROM chained
GROUP BY ALL
