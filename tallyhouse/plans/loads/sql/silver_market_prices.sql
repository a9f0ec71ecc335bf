SELECT price_id, security_id, price_date, open_price, high_price, low_price, close_price, adjusted_close_price,
       price_currency, fx_rate_to_base, created_at, updated_at, dq_status, rejection_reason
FROM kept_market_prices
