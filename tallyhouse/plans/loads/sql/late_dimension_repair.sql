SELECT *, (repaired_since - load_date)::INTEGER AS days_waited
FROM (
    SELECT trade_id, load_date, 'dim_account' AS dimension, account_id AS business_id,
           (SELECT min(effective_start_date) FROM dim_account d WHERE d.account_id = f.account_id) AS repaired_since
    FROM fact_trade f
    WHERE account_since IS NULL
    UNION ALL
    SELECT trade_id, load_date, 'dim_security', security_id,
           (SELECT min(effective_start_date) FROM dim_security d WHERE d.security_id = f.security_id)
    FROM fact_trade f
    WHERE security_since IS NULL
)
