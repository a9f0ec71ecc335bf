SELECT * FROM kept_customers WHERE dq_status = 'VALID'
