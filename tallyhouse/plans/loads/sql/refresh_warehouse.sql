-- In place of customer_feed: landed_customers
-- In place of account_feed: landed_accounts
-- In place of security_feed: landed_securities
-- In place of trade_feed: landed_trades
-- In place of cash_feed: landed_cash_transactions
-- In place of price_feed: landed_market_prices
-- In place of snapshot_days: landing_snapshot_days
SELECT * FROM fact_portfolio_position
