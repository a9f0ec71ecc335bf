-- How the rules judge every row that cleansing keeps, over all six feeds.
SELECT 'customer_feed' AS feed, passes, dq_status, rejection_reason FROM kept_customers
UNION ALL SELECT 'account_feed', passes, dq_status, rejection_reason FROM kept_accounts
UNION ALL SELECT 'security_feed', passes, dq_status, rejection_reason FROM kept_securities
UNION ALL SELECT 'trade_feed', passes, dq_status, rejection_reason FROM kept_trades
UNION ALL SELECT 'cash_feed', passes, dq_status, rejection_reason FROM kept_cash_transactions
UNION ALL SELECT 'price_feed', passes, dq_status, rejection_reason FROM kept_market_prices
