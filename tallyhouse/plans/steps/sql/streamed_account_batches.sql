SELECT account_id, load_date, account_status FROM daily_accounts WHERE dq_status = 'VALID'
