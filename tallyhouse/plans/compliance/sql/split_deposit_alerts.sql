WITH just_under AS (
    SELECT * FROM valid_cash_transactions
    WHERE transaction_type = 'DEPOSIT' AND transaction_status = 'SUCCESS' AND amount >= 9000 AND amount < 10000
)
SELECT d.reference_number, account_id, currency, d.transaction_date,
       count(*) AS deposits, sum(e.amount) AS total_amount, min(e.transaction_date) AS first_deposit_time
FROM just_under d
JOIN just_under e USING (account_id, currency)
WHERE e.transaction_date BETWEEN d.transaction_date - INTERVAL 168 HOUR AND d.transaction_date
GROUP BY ALL
HAVING count(*) >= 3
