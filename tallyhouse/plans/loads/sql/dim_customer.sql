-- The surrogate key is any unique number and is left out.
WITH opened AS (
    SELECT *, md5(concat(customer_id, '|', email)) AS tracked
    FROM daily_customers
    WHERE dq_status = 'VALID'
    QUALIFY customer_id IS NULL OR tracked IS DISTINCT FROM lag(tracked)
        OVER (PARTITION BY customer_id ORDER BY load_date)
), ended AS (
    SELECT *, (SELECT min(n.load_date) - 1 FROM opened n
               WHERE n.customer_id = o.customer_id AND n.load_date > o.load_date) AS effective_end_date
    FROM opened o
)
SELECT customer_id, coalesce(customer_type, 'UNKNOWN') AS customer_type,
       if(customer_type = 'INDIVIDUAL', first_name || ' ' || last_name, coalesce(organization_name, 'UNKNOWN'))
           AS customer_display_name,
       email, phone_number, tax_identifier, risk_profile, coalesce(kyc_status, 'PENDING') AS kyc_status,
       load_date AS effective_start_date, effective_end_date, effective_end_date IS NULL AS is_current,
       tracked AS record_hash
FROM ended
