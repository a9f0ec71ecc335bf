-- Every delivered row, standardised and judged on its own.
WITH standardised AS (
    SELECT * REPLACE (
        CASE WHEN upper(trim(transaction_type, ' ')) IN ('DEPOSIT', 'WITHDRAWAL', 'DIVIDEND', 'FEE')
             THEN upper(trim(transaction_type, ' ')) ELSE 'UNKNOWN' END AS transaction_type,
        CASE WHEN upper(trim(transaction_status, ' ')) IN ('SUCCESS', 'FAILED', 'PENDING', 'CANCELLED')
             THEN upper(trim(transaction_status, ' ')) ELSE 'INVALID' END AS transaction_status,
        upper(trim(currency, ' ')) AS currency,
        coalesce(fee_amount, 0) AS fee_amount
    )
    FROM cash_feed
), checked AS (
    SELECT *, MAP {
        'INVALID_CURRENCY': regexp_full_match(currency, '[A-Z]{3}'),
        'INVALID_AMOUNT': coalesce(amount, 0) > 0,
        'INVALID_TRANSACTION_STATUS': transaction_status <> 'INVALID',
        'MISSING_REFERENCE_NUMBER': coalesce(trim(reference_number, ' '), '') <> ''
    } AS passes
    FROM standardised
)
SELECT *,
       load_timestamp::DATE AS load_date,
       if(list_bool_and([passed IS TRUE FOR passed IN map_values(passes)]), 'VALID', 'REJECTED') AS dq_status,
       map_keys(passes)[list_position(map_values(passes), false)] AS rejection_reason
FROM checked
