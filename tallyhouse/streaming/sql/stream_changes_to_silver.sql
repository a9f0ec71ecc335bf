SELECT load_date, cash_transaction_id, account_id, reference_number, transaction_type, transaction_status,
       amount, fee_amount, currency, dq_status, rejection_reason
FROM daily_cash_transactions
