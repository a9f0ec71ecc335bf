-- Every delivered row, standardised and judged on its own.
WITH standardised AS (
    SELECT * REPLACE (
        CASE WHEN upper(trim(account_type, ' ')) IN ('SAVINGS', 'CURRENT', 'INVESTMENT', 'RETIREMENT', 'LOAN')
             THEN upper(trim(account_type, ' ')) ELSE 'UNKNOWN' END AS account_type,
        CASE WHEN upper(trim(account_status, ' ')) IN ('ACTIVE', 'INACTIVE', 'CLOSED', 'SUSPENDED')
             THEN upper(trim(account_status, ' ')) ELSE 'UNKNOWN' END AS account_status,
        upper(trim(base_currency, ' ')) AS base_currency,
        CASE WHEN trim(advisor_code, ' ') <> '' THEN advisor_code ELSE 'UNASSIGNED' END AS advisor_code
    )
    FROM account_feed
), checked AS (
    SELECT *, MAP {
        'INVALID_BASE_CURRENCY': regexp_full_match(base_currency, '[A-Z]{3}'),
        'INVALID_CLOSED_DATE': closed_date IS NULL OR closed_date >= opened_date,
        'MISSING_ACCOUNT_NUMBER': coalesce(trim(account_number, ' '), '') <> ''
    } AS passes
    FROM standardised
)
SELECT *,
       load_timestamp::DATE AS load_date,
       if(list_bool_and([passed IS TRUE FOR passed IN map_values(passes)]), 'VALID', 'REJECTED') AS dq_status,
       map_keys(passes)[list_position(map_values(passes), false)] AS rejection_reason
FROM checked
