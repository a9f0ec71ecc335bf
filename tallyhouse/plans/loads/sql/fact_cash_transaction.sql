SELECT cash_transaction_id, load_date,
       t.account_id, a.effective_start_date AS account_since,
       c.customer_id, c.effective_start_date AS customer_since,
       transaction_date::DATE AS transaction_date, transaction_type, amount, fee_amount,
       TRY_CAST(amount::DECIMAL(38, 4) - fee_amount AS DECIMAL(18, 4)) AS net_cash_amount,
       CASE WHEN transaction_type IN ('DEPOSIT', 'DIVIDEND') THEN amount
            WHEN transaction_type IN ('WITHDRAWAL', 'FEE') THEN -amount ELSE 0 END AS signed_cash_flow,
       currency, transaction_status
FROM first_valid_cash t
ASOF LEFT JOIN dim_account a ON t.account_id = a.account_id AND load_date >= a.effective_start_date
ASOF LEFT JOIN dim_customer c ON a.customer_id = c.customer_id AND load_date >= c.effective_start_date
