WITH movements AS (
    SELECT * FROM judged_cash_transactions WHERE dq_status = 'VALID' AND transaction_status = 'SUCCESS'
)
SELECT w.reference_number, account_id, currency, w.transaction_date, w.amount, max(d.transaction_date) AS deposit_time
FROM movements w
JOIN movements d USING (account_id, currency)
WHERE w.transaction_type = 'WITHDRAWAL' AND d.transaction_type = 'DEPOSIT' AND d.amount >= 5000
  AND w.transaction_date BETWEEN d.transaction_date AND d.transaction_date + INTERVAL 24 HOUR
  AND w.amount BETWEEN d.amount::DECIMAL(38, 4) * 0.9 AND d.amount
GROUP BY ALL
