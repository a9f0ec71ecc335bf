SELECT * FROM kept_market_prices WHERE dq_status = 'VALID'
