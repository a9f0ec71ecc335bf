WITH activity AS (
    SELECT account_id, max(day) AS last_activity_date
    FROM (
        SELECT account_id, trade_date::DATE AS day FROM valid_trades WHERE trade_status = 'COMPLETED'
        UNION ALL
        SELECT account_id, transaction_date::DATE FROM valid_cash_transactions
        WHERE transaction_status = 'SUCCESS' AND transaction_type IN ('DEPOSIT', 'WITHDRAWAL')
    )
    WHERE day <= DATE '2024-06-25'
    GROUP BY account_id
)
SELECT account_id, customer_id, last_activity_date,
       (DATE '2024-06-25' - coalesce(last_activity_date, opened_date))::INTEGER AS idle_days
FROM valid_accounts
LEFT JOIN activity USING (account_id)
WHERE account_status = 'ACTIVE' AND account_id IS NOT NULL AND coalesce(idle_days, 90) >= 90
