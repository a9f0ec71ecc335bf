SELECT * FROM kept_accounts WHERE dq_status = 'VALID'
