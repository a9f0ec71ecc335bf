SELECT customer_id, customer_type, first_name, last_name, organization_name, email, phone_number,
       tax_identifier, risk_profile, kyc_status, created_at, updated_at, dq_status, rejection_reason
FROM kept_customers
