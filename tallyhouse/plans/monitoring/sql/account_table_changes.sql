WITH earlier AS (
    SELECT * FROM judged_accounts
    WHERE load_timestamp < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
), old_state AS (
    SELECT * FROM earlier
    QUALIFY dq_status = 'VALID' AND row_number() OVER (
        PARTITION BY account_number ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
)
SELECT coalesce(o.account_id, n.account_id) AS account_id,
       CASE WHEN o.account_id IS NULL THEN 'INSERT' WHEN n.account_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
           AS change_type,
       CASE WHEN change_type = 'UPDATE' THEN concat_ws(',',
           CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
           CASE WHEN o.account_number IS DISTINCT FROM n.account_number THEN 'account_number' END,
           CASE WHEN o.account_type IS DISTINCT FROM n.account_type THEN 'account_type' END,
           CASE WHEN o.account_status IS DISTINCT FROM n.account_status THEN 'account_status' END,
           CASE WHEN o.base_currency IS DISTINCT FROM n.base_currency THEN 'base_currency' END,
           CASE WHEN o.opened_date IS DISTINCT FROM n.opened_date THEN 'opened_date' END,
           CASE WHEN o.closed_date IS DISTINCT FROM n.closed_date THEN 'closed_date' END,
           CASE WHEN o.advisor_code IS DISTINCT FROM n.advisor_code THEN 'advisor_code' END,
           CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
           CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END
       ) END AS changed_fields,
       o.account_status AS old_status, n.account_status AS new_status,
       o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM old_state o
FULL JOIN valid_accounts n ON o.account_id = n.account_id
WHERE coalesce(o.account_id, n.account_id) IS NOT NULL AND changed_fields IS DISTINCT FROM ''
