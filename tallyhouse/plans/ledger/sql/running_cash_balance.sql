SELECT account_id, currency, ledger_date, count(*) AS entries, sum(cash) AS cash_flow, sum(settled) AS trade_flow,
       sum(sum(cash) + sum(settled)) OVER (PARTITION BY account_id, currency ORDER BY ledger_date) AS balance
FROM (
    SELECT account_id, currency, transaction_date::DATE AS ledger_date,
           CASE WHEN transaction_type IN ('DEPOSIT', 'DIVIDEND') THEN amount
                WHEN transaction_type IN ('WITHDRAWAL', 'FEE') THEN -amount ELSE 0 END AS cash,
           0 AS settled
    FROM valid_cash_transactions
    WHERE transaction_status = 'SUCCESS' AND account_id IS NOT NULL AND transaction_date IS NOT NULL
    UNION ALL
    SELECT account_id, trade_currency, settlement_date, 0,
           coalesce(if(trade_type = 'BUY', -net_trade_amount, net_trade_amount), 0)
    FROM costed_trades
    WHERE trade_status = 'COMPLETED'
)
GROUP BY account_id, currency, ledger_date
