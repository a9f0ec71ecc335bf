SELECT account_id, customer_id, account_number, account_type, account_status, base_currency, opened_date,
       closed_date, advisor_code, created_at, updated_at, dq_status, rejection_reason
FROM kept_accounts
