SELECT trade_id, load_date, trade_id IS NULL OR load_date = min(load_date) OVER (PARTITION BY trade_id) AS is_new
FROM daily_trades
WHERE dq_status = 'VALID'
