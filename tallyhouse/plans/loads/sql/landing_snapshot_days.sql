-- A refresh takes a snapshot on each day on which trades, securities or prices had a batch.
SELECT day AS position_date, day AS sees_through,
       (SELECT max(load_date) FROM daily_market_prices WHERE load_date <= day) AS price_day
FROM (
    SELECT load_date AS day FROM daily_trades
    UNION SELECT load_date FROM daily_securities
    UNION SELECT load_date FROM daily_market_prices
)
