WITH old_state AS (
    SELECT DISTINCT ON (security_id) * FROM security_feed WHERE load_timestamp < TIMESTAMP '2024-04-01'
    ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
), new_state AS (
    SELECT DISTINCT ON (security_id) * FROM security_feed WHERE security_id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
)
SELECT n.security_id, if(o.security_id IS NULL, 'INSERT', 'UPDATE') AS change_type,
       CASE WHEN change_type = 'UPDATE' THEN concat_ws(',',
           CASE WHEN o.security_name IS DISTINCT FROM n.security_name THEN 'security_name' END,
           CASE WHEN o.isin_code IS DISTINCT FROM n.isin_code THEN 'isin_code' END,
           CASE WHEN o.exchange_code IS DISTINCT FROM n.exchange_code THEN 'exchange_code' END
       ) END AS changed_fields
FROM new_state n
LEFT JOIN old_state o ON o.security_id = n.security_id
WHERE changed_fields IS DISTINCT FROM ''
