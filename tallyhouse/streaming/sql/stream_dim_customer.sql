SELECT * EXCLUDE (customer_type, phone_number, tax_identifier) FROM dim_customer
