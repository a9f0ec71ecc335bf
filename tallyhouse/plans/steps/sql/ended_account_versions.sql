SELECT account_id, effective_start_date, effective_end_date
FROM dim_account
WHERE DATE '2024-03-31' BETWEEN effective_start_date AND effective_end_date
