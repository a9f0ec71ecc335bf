SELECT account_id, effective_start_date, effective_end_date
FROM dim_account
WHERE effective_start_date >= DATE '2024-04-01'
