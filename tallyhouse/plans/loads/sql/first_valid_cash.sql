-- Each cash movement as it first arrived valid.
SELECT * REPLACE (coalesce(cash_transaction_id, 'UNKNOWN') AS cash_transaction_id)
FROM daily_cash_transactions
WHERE dq_status = 'VALID'
QUALIFY load_date = min(load_date) OVER (PARTITION BY coalesce(cash_transaction_id, 'UNKNOWN'))
