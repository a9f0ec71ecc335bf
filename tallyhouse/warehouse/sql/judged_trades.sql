-- Every delivered row, standardised and judged on its own.
WITH standardised AS (
    SELECT * REPLACE (
        CASE WHEN upper(trim(trade_type, ' ')) IN ('BUY', 'SELL')
             THEN upper(trim(trade_type, ' ')) ELSE 'UNKNOWN' END AS trade_type,
        CASE WHEN upper(trim(trade_status, ' ')) IN ('COMPLETED', 'PENDING', 'FAILED', 'CANCELLED')
             THEN upper(trim(trade_status, ' ')) ELSE 'INVALID' END AS trade_status,
        upper(trim(trade_currency, ' ')) AS trade_currency,
        coalesce(brokerage_rate, 0)::DECIMAL(10, 6) AS brokerage_rate,
        coalesce(tax_rate, 0)::DECIMAL(10, 6) AS tax_rate,
        coalesce(exchange_fee, 0) AS exchange_fee
    )
    FROM trade_feed
), checked AS (
    SELECT *, MAP {
        'INVALID_TRADE_TYPE': trade_type <> 'UNKNOWN',
        'INVALID_QUANTITY': coalesce(quantity, 0) > 0,
        'INVALID_TRADE_PRICE': coalesce(trade_price, 0) > 0,
        'INVALID_SETTLEMENT_DATE': settlement_date IS NOT NULL AND settlement_date >= trade_date::DATE,
        'INVALID_TRADE_CURRENCY': regexp_full_match(trade_currency, '[A-Z]{3}'),
        'MISSING_ACCOUNT_ID': coalesce(trim(account_id, ' '), '') <> '',
        'MISSING_SECURITY_ID': coalesce(trim(security_id, ' '), '') <> '',
        'INVALID_TRADE_STATUS': trade_status <> 'INVALID'
    } AS passes
    FROM standardised
)
SELECT *,
       load_timestamp::DATE AS load_date,
       if(list_bool_and([passed IS TRUE FOR passed IN map_values(passes)]), 'VALID', 'REJECTED') AS dq_status,
       map_keys(passes)[list_position(map_values(passes), false)] AS rejection_reason
FROM checked
