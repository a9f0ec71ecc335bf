WITH series AS (
    SELECT price_id, security_id, price_date, adjusted_close_price,
           quantile_disc(adjusted_close_price, 0.5) OVER around AS lower_median,
           -quantile_disc(-adjusted_close_price, 0.5) OVER around AS upper_median
    FROM valid_market_prices
    WINDOW around AS (
        PARTITION BY security_id, price_date > DATE '2024-06-25' ORDER BY price_date
        ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
)
SELECT *, CASE
    WHEN price_date > DATE '2024-06-25' THEN 'FUTURE_DATED'
    WHEN adjusted_close_price > 3 * upper_median OR 3 * adjusted_close_price < lower_median THEN 'SPIKE'
END AS finding
FROM series
WHERE finding IS NOT NULL
