SELECT trade_id, load_date,
       md5(trade_id || '|' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%g')
           || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%g')) AS record_hash
FROM daily_trades
QUALIFY dq_status = 'VALID' AND load_date = max(load_date) OVER ()
