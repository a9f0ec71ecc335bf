WITH peaks AS (
    SELECT *, max(adjusted_close_price) OVER (PARTITION BY security_id ORDER BY price_date) AS peak
    FROM valid_market_prices
), troughs AS (
    SELECT security_id, peak, price_date AS trough,
           1 - (adjusted_close_price * 1000000::HUGEINT)::BIGINT / (peak * 1000000::HUGEINT)::BIGINT AS max_drawdown
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY max_drawdown DESC, price_date) = 1
)
SELECT security_id, max_drawdown,
       max(price_date) FILTER (price_date < trough AND adjusted_close_price = peak) AS peak_date,
       min(trough) FILTER (max_drawdown > 0) AS trough_date,
       min(price_date) FILTER (max_drawdown > 0 AND price_date > trough AND adjusted_close_price >= peak)
           AS recovery_date
FROM troughs
JOIN valid_market_prices USING (security_id)
GROUP BY security_id, max_drawdown
