WITH rates AS (
    SELECT price_currency, price_date, list_sort(list(fx_rate_to_base))[(count(*) + 1) // 2] AS rate
    FROM valid_market_prices
    GROUP BY price_currency, price_date
)
SELECT account_id, date_trunc('month', trade_date)::DATE AS month_start,
       count(*) AS trades, count(*) FILTER (rate IS NULL) AS unconverted,
       coalesce(sum(round(trade_value * rate, 4)) FILTER (trade_type = 'BUY'), 0) AS bought_base,
       coalesce(sum(round(trade_value * rate, 4)) FILTER (trade_type = 'SELL'), 0) AS sold_base
FROM costed_trades
ASOF LEFT JOIN rates ON trade_currency = price_currency AND trade_date::DATE >= price_date
WHERE trade_status = 'COMPLETED'
GROUP BY ALL
