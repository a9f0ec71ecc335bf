SELECT security_id, load_date, price_date, adjusted_close_price, price_currency, fx_rate_to_base
FROM daily_market_prices
WHERE dq_status = 'VALID'
QUALIFY price_date = max(price_date) OVER (PARTITION BY security_id, load_date)
