-- Every delivered row, standardised and judged on its own.
WITH standardised AS (
    SELECT * REPLACE (
        lower(trim(email, ' ')) AS email,
        left(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) AS phone_number,
        CASE WHEN upper(trim(risk_profile, ' ')) IN ('LOW', 'MEDIUM', 'HIGH')
             THEN upper(trim(risk_profile, ' ')) ELSE 'UNKNOWN' END AS risk_profile,
        coalesce(first_name, CASE customer_type WHEN 'INDIVIDUAL' THEN 'UNKNOWN' END) AS first_name,
        coalesce(last_name, CASE customer_type WHEN 'INDIVIDUAL' THEN 'UNKNOWN' END) AS last_name,
        coalesce(organization_name, CASE customer_type WHEN 'ORGANIZATION' THEN 'UNKNOWN_ORG' END) AS organization_name
    )
    FROM customer_feed
), checked AS (
    SELECT *, MAP {
        'INVALID_EMAIL': regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.+-]+'),
        'INVALID_PHONE': length(phone_number) = 10,
        'INVALID_TAX_ID': regexp_full_match(tax_identifier, '[0-9]{3}-[0-9]{2}-[0-9]{4}')
    } AS passes
    FROM standardised
)
SELECT *,
       load_timestamp::DATE AS load_date,
       if(list_bool_and([passed IS TRUE FOR passed IN map_values(passes)]), 'VALID', 'REJECTED') AS dq_status,
       map_keys(passes)[list_position(map_values(passes), false)] AS rejection_reason
FROM checked
