-- Every delivered row, standardised and judged on its own.
WITH standardised AS (
    SELECT * REPLACE (
        upper(trim(price_currency, ' ')) AS price_currency,
        coalesce(adjusted_close_price, close_price) AS adjusted_close_price
    )
    FROM price_feed
), checked AS (
    SELECT *, MAP {
        'INVALID_PRICE_CURRENCY': regexp_full_match(price_currency, '[A-Z]{3}'),
        'HIGH_PRICE_LESS_THAN_LOW_PRICE': coalesce(high_price >= low_price, false),
        'INVALID_PRICE_VALUE': (open_price > 0 AND high_price > 0 AND low_price > 0
                                AND close_price > 0 AND adjusted_close_price > 0) IS TRUE,
        'INVALID_FX_RATE': coalesce(fx_rate_to_base, 0) > 0,
        'MISSING_SECURITY_ID': coalesce(trim(security_id, ' '), '') <> '',
        'MISSING_PRICE_DATE': price_date IS NOT NULL
    } AS passes
    FROM standardised
)
SELECT *,
       load_timestamp::DATE AS load_date,
       if(list_bool_and([passed IS TRUE FOR passed IN map_values(passes)]), 'VALID', 'REJECTED') AS dq_status,
       map_keys(passes)[list_position(map_values(passes), false)] AS rejection_reason
FROM checked
