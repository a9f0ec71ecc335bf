SELECT cash_transaction_id, account_id, transaction_date, transaction_type, amount, currency, reference_number,
       transaction_status, fee_amount, created_at, updated_at, dq_status, rejection_reason
FROM kept_cash_transactions
