WITH rejudged AS (
    SELECT *, [regexp_full_match(isin_code, '[A-Z]{2}[A-Z0-9]{9}[0-9]?')] || map_values(passes)[2:] AS verdicts,
           list_bool_and([passed IS TRUE FOR passed IN verdicts]) AS is_valid,
           map_keys(passes)[list_position(verdicts, false)] AS new_reason
    FROM daily_securities
), reviewed AS (
    SELECT *, coalesce(security_id, 'UNKNOWN') AS id, CASE
        WHEN NOT is_valid THEN 'STILL_REJECTED'
        WHEN load_date < max(load_date) FILTER (is_valid) OVER (PARTITION BY security_id) THEN 'SUPERSEDED'
        ELSE 'RELEASED'
    END AS outcome
    FROM rejudged
    QUALIFY dq_status = 'REJECTED'
)
SELECT load_date, r.security_id, r.isin_code, rejection_reason AS old_reason, new_reason, outcome, CASE
    WHEN outcome = 'RELEASED'
        AND row_number() OVER (
            PARTITION BY id, outcome ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
        ) = 1
        AND md5(concat(nullif(id, 'UNKNOWN'), '|', r.isin_code, '|', r.exchange_code)) IS DISTINCT FROM s.record_hash
    THEN (SELECT max(load_timestamp)::DATE + 1 FROM security_feed)
END AS version_since
FROM reviewed r
LEFT JOIN dim_security s ON s.security_id = id AND is_current
