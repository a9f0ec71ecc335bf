-- The surrogate key is left out.
SELECT reference_number, t.account_id, c.customer_id, c.effective_start_date AS customer_since
FROM valid_cash_transactions t
LEFT JOIN dim_account a ON a.account_id = t.account_id AND a.is_current
LEFT JOIN dim_customer c ON c.customer_id = a.customer_id AND c.is_current
