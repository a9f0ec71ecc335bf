SELECT *
FROM (
    SELECT 'dim_customer' AS dimension, customer_id AS business_id,
           unnest(['risk_profile', 'kyc_status', 'phone_number']) AS attribute,
           unnest([d.risk_profile, d.kyc_status, d.phone_number]) AS stored_value,
           unnest([v.risk_profile, coalesce(v.kyc_status, 'PENDING'), v.phone_number]) AS latest_value,
           effective_start_date
    FROM dim_customer d JOIN valid_customers v USING (customer_id) WHERE is_current
    UNION ALL
    SELECT 'dim_account', account_id, unnest(['account_type', 'advisor_code']),
           unnest([d.account_type, d.advisor_code]), unnest([v.account_type, v.advisor_code]), effective_start_date
    FROM dim_account d JOIN valid_accounts v USING (account_id) WHERE is_current
    UNION ALL
    SELECT 'dim_security', security_id, unnest(['security_symbol', 'security_name', 'asset_class']),
           unnest([d.security_symbol, d.security_name, d.asset_class]),
           unnest([coalesce(v.security_symbol, 'UNKNOWN'), v.security_name, v.asset_class]), effective_start_date
    FROM dim_security d JOIN valid_securities v USING (security_id) WHERE is_current
)
WHERE business_id <> 'UNKNOWN' AND stored_value IS DISTINCT FROM latest_value
