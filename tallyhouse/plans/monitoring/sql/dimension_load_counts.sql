WITH batches AS (
    SELECT dimension, load_date, count(*) AS processed
    FROM (
        SELECT 'dim_customer' AS dimension, load_date, dq_status FROM daily_customers
        UNION ALL SELECT 'dim_account', load_date, dq_status FROM daily_accounts
        UNION ALL SELECT 'dim_security', load_date, dq_status FROM daily_securities
    )
    WHERE dq_status = 'VALID'
    GROUP BY ALL
), spans AS (
    SELECT 'dim_customer' AS dimension, effective_start_date, effective_end_date FROM dim_customer
    UNION ALL SELECT 'dim_account', effective_start_date, effective_end_date FROM dim_account
    UNION ALL SELECT 'dim_security', effective_start_date, effective_end_date FROM dim_security
)
SELECT dimension, load_date, processed,
       count(*) FILTER (effective_start_date = load_date) AS inserted,
       count(*) FILTER (effective_end_date = load_date - 1) AS expired,
       processed - inserted AS unchanged,
       count(*) FILTER (load_date BETWEEN effective_start_date AND coalesce(effective_end_date, load_date))
           AS current_rows
FROM batches
JOIN spans USING (dimension)
GROUP BY dimension, load_date, processed
