SELECT security_id, security_symbol, security_name, isin_code, security_type, asset_class, exchange_code,
       currency, face_value, coupon_rate, maturity_date, created_at, updated_at, dq_status, rejection_reason
FROM kept_securities
