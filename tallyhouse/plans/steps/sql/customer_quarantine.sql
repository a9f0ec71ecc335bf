SELECT customer_id, load_date, rejection_reason FROM daily_customers WHERE dq_status = 'REJECTED'
