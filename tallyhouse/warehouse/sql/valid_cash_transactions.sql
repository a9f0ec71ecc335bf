SELECT * FROM kept_cash_transactions WHERE dq_status = 'VALID'
