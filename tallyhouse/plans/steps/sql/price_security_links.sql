-- The surrogate key is left out.
SELECT p.security_id, price_date, effective_start_date AS security_since
FROM valid_market_prices p
LEFT JOIN dim_security s ON s.security_id = p.security_id AND is_current
