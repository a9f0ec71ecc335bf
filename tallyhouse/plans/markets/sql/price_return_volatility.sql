WITH steps AS (
    SELECT security_id, price_date, adjusted_close_price,
           (price_date - lag(price_date) OVER series)::INTEGER AS gap_days,
           (adjusted_close_price * 1000000::HUGEINT)::BIGINT
               / (lag(adjusted_close_price) OVER series * 1000000::HUGEINT)::BIGINT - 1 AS price_return
    FROM valid_market_prices
    WINDOW series AS (PARTITION BY security_id ORDER BY price_date)
)
SELECT *,
       CASE WHEN count(*) OVER recent = 20 THEN avg(adjusted_close_price::DOUBLE) OVER recent END AS average_20,
       CASE WHEN count(price_return) OVER recent = 20 THEN stddev_samp(price_return) OVER recent END AS volatility_20
FROM steps
WINDOW recent AS (PARTITION BY security_id ORDER BY price_date ROWS 19 PRECEDING)
