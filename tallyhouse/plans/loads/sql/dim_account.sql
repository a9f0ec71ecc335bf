-- The surrogate key is any unique number and is left out.
WITH newest AS (
    SELECT *, coalesce(account_id, 'UNKNOWN') AS id,
           md5(concat(account_id, '|', customer_id, '|', account_number, '|', account_status, '|', base_currency))
               AS tracked
    FROM daily_accounts
    WHERE dq_status = 'VALID'
    QUALIFY row_number() OVER (
        PARTITION BY load_date, id ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
), opened AS (
    SELECT * FROM newest QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY load_date)
), ended AS (
    SELECT *, lead(load_date) OVER (PARTITION BY id ORDER BY load_date) - 1 AS effective_end_date FROM opened
)
SELECT id AS account_id, coalesce(customer_id, 'UNKNOWN') AS customer_id, account_number, account_type,
       account_status, base_currency, opened_date, closed_date, advisor_code,
       load_date AS effective_start_date, effective_end_date, effective_end_date IS NULL AS is_current,
       tracked AS record_hash
FROM ended
