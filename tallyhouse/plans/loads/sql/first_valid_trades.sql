-- Each trade as it first arrived valid. Trades without an id always count.
SELECT * FROM daily_trades
WHERE dq_status = 'VALID'
QUALIFY trade_id IS NULL OR load_date = min(load_date) OVER (PARTITION BY trade_id)
