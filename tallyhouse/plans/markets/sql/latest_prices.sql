SELECT security_id, price_date, adjusted_close_price, price_currency, fx_rate_to_base
FROM valid_market_prices
QUALIFY price_date = max(price_date) OVER (PARTITION BY security_id)
