SELECT trade_id, load_date, if(dq_status = 'VALID', 'silver.trades', 'rejected.trades') AS destination
FROM daily_trades
