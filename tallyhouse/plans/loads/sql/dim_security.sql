-- The surrogate key is any unique number and is left out.
WITH opened AS (
    SELECT *, coalesce(security_id, 'UNKNOWN') AS id,
           md5(concat(nullif(security_id, 'UNKNOWN'), '|', isin_code, '|', exchange_code)) AS tracked
    FROM daily_securities
    WHERE dq_status = 'VALID'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY load_date)
), ended AS (
    SELECT *, lead(load_date) OVER (PARTITION BY id ORDER BY load_date) - 1 AS effective_end_date FROM opened
)
SELECT id AS security_id, coalesce(security_symbol, 'UNKNOWN') AS security_symbol, security_name, isin_code,
       security_type, asset_class, exchange_code, currency, face_value,
       coalesce(coupon_rate, 0)::DECIMAL(10, 4) AS coupon_rate, maturity_date,
       load_date AS effective_start_date, effective_end_date, effective_end_date IS NULL AS is_current,
       tracked AS record_hash
FROM ended
