SELECT * FROM kept_trades WHERE dq_status = 'VALID'
