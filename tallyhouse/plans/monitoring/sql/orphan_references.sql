WITH uses AS (
    SELECT 'account_feed.customer_id' AS relation, 'customer_feed' AS feed, customer_id AS id FROM valid_accounts
    UNION ALL SELECT 'trade_feed.account_id', 'account_feed', account_id FROM valid_trades
    UNION ALL SELECT 'trade_feed.security_id', 'security_feed', security_id FROM valid_trades
    UNION ALL SELECT 'cash_feed.account_id', 'account_feed', account_id FROM valid_cash_transactions
    UNION ALL SELECT 'price_feed.security_id', 'security_feed', security_id FROM valid_market_prices
), masters AS (
    SELECT 'customer_feed' AS feed, customer_id AS id FROM valid_customers
    UNION ALL SELECT 'account_feed', account_id FROM valid_accounts
    UNION ALL SELECT 'security_feed', security_id FROM valid_securities
)
SELECT relation, id AS missing_id, count(*) AS referring_rows, if(delivered, 'NOT_VALID', 'NEVER_DELIVERED') AS cause
FROM uses
ANTI JOIN masters USING (feed, id)
LEFT JOIN (SELECT DISTINCT feed, id, true AS delivered FROM delivered_rows) USING (feed, id)
WHERE id IS NOT NULL
GROUP BY ALL
