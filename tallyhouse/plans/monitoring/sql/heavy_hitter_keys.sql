SELECT key_column, key_value, count(*) AS estimated_rows, total_rows
FROM (
    SELECT unnest(['account_id', 'security_id']) AS key_column, unnest([account_id, security_id]) AS key_value,
           (SELECT count(*) FROM trade_feed) AS total_rows
    FROM trade_feed
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) * 100 >= total_rows
