WITH pairs AS (
    SELECT *, lead(price_date) OVER (PARTITION BY security_id ORDER BY price_date) AS next_price_date
    FROM valid_market_prices
    WHERE price_date <= DATE '2024-06-25'
)
SELECT security_id, price_date AS last_price_date, next_price_date, count(*)::INTEGER AS missing_weekdays,
       adjusted_close_price AS last_adjusted_close
FROM (
    SELECT *, unnest(range(price_date + 1, coalesce(next_price_date, DATE '2024-06-26'), INTERVAL 1 DAY)) AS skipped
    FROM pairs
)
WHERE isodow(skipped) <= 5
GROUP BY ALL
HAVING count(*) >= 3
