-- Every delivered row, standardised and judged on its own.
WITH standardised AS (
    SELECT * REPLACE (
        upper(trim(security_symbol, ' ')) AS security_symbol,
        upper(trim(isin_code, ' ')) AS isin_code,
        upper(trim(currency, ' ')) AS currency,
        CASE WHEN upper(trim(security_type, ' ')) IN ('STOCK', 'BOND', 'ETF', 'MUTUAL FUND', 'OPTION', 'FUTURE')
             THEN upper(trim(security_type, ' ')) ELSE 'UNKNOWN' END AS security_type,
        CASE WHEN upper(trim(asset_class, ' ')) IN ('EQUITY', 'FIXED INCOME', 'COMMODITY', 'FOREX', 'DERIVATIVE')
             THEN upper(trim(asset_class, ' ')) ELSE 'UNKNOWN' END AS asset_class,
        CASE WHEN upper(trim(security_type, ' ')) = 'BOND'
             THEN coupon_rate ELSE coalesce(coupon_rate, 0) END::DECIMAL(10, 4) AS coupon_rate
    )
    FROM security_feed
), checked AS (
    SELECT *, MAP {
        'INVALID_ISIN_CODE': regexp_full_match(isin_code, '[A-Z]{2}[A-Z0-9]{9}'),
        'INVALID_CURRENCY': regexp_full_match(currency, '[A-Z]{3}'),
        'MISSING_MATURITY_DATE_FOR_BOND': security_type <> 'BOND' OR maturity_date IS NOT NULL,
        'INVALID_FACE_VALUE': coalesce(face_value, 0) > 0,
        'MISSING_EXCHANGE_CODE': coalesce(trim(exchange_code, ' '), '') <> '',
        'MISSING_SECURITY_NAME': coalesce(trim(security_name, ' '), '') <> ''
    } AS passes
    FROM standardised
)
SELECT *,
       load_timestamp::DATE AS load_date,
       if(list_bool_and([passed IS TRUE FOR passed IN map_values(passes)]), 'VALID', 'REJECTED') AS dq_status,
       map_keys(passes)[list_position(map_values(passes), false)] AS rejection_reason
FROM checked
