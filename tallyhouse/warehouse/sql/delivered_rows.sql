-- The identity and lineage of every row in the six histories.
SELECT 'customer_feed' AS feed, customer_id AS id, updated_at, source_file_name, file_row_number, load_timestamp
FROM customer_feed
UNION ALL
SELECT 'account_feed', account_id, updated_at, source_file_name, file_row_number, load_timestamp FROM account_feed
UNION ALL
SELECT 'security_feed', security_id, updated_at, source_file_name, file_row_number, load_timestamp FROM security_feed
UNION ALL
SELECT 'trade_feed', trade_id, updated_at, source_file_name, file_row_number, load_timestamp FROM trade_feed
UNION ALL
SELECT 'cash_feed', cash_transaction_id, updated_at, source_file_name, file_row_number, load_timestamp FROM cash_feed
UNION ALL
SELECT 'price_feed', price_id, updated_at, source_file_name, file_row_number, load_timestamp FROM price_feed
