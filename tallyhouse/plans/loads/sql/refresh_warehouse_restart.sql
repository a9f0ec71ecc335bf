-- The table sizes of an uninterrupted refresh, whose substitutions hold for all the tables named after it.
SELECT 'GOLD' AS layer, 'fact_portfolio_position' AS table_name, count(*) AS row_count FROM refresh_warehouse
UNION ALL SELECT 'GOLD', 'fact_trade', count(*) FROM fact_trade
UNION ALL SELECT 'GOLD', 'fact_cash_transaction', count(*) FROM fact_cash_transaction
UNION ALL SELECT 'GOLD', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'GOLD', 'dim_account', count(*) FROM dim_account
UNION ALL SELECT 'GOLD', 'dim_security', count(*) FROM dim_security
UNION ALL (
    WITH batches AS (
        SELECT 'customer_feed' AS feed, load_date, dq_status FROM daily_customers
        UNION ALL SELECT 'account_feed', load_date, dq_status FROM daily_accounts
        UNION ALL SELECT 'security_feed', load_date, dq_status FROM daily_securities
        UNION ALL SELECT 'trade_feed', load_date, dq_status FROM daily_trades
        UNION ALL SELECT 'cash_feed', load_date, dq_status FROM daily_cash_transactions
        UNION ALL SELECT 'price_feed', load_date, dq_status FROM daily_market_prices
    ), stored AS (
        SELECT 'BRONZE' AS layer, feed FROM bronze_changes WHERE is_final
        UNION ALL SELECT 'REJECTED', feed FROM batches WHERE dq_status = 'REJECTED'
        UNION ALL SELECT 'SILVER', feed FROM batches
        QUALIFY dq_status = 'VALID' AND load_date = max(load_date) OVER (PARTITION BY feed)
    )
    SELECT layer, table_name, (SELECT count(*) FROM stored s WHERE s.layer = l.layer AND s.feed = t.feed)
    FROM (VALUES ('BRONZE'), ('SILVER'), ('REJECTED')) l(layer),
         (VALUES ('customer_feed', 'customers'), ('account_feed', 'accounts'), ('security_feed', 'securities'),
                 ('trade_feed', 'trades'), ('cash_feed', 'cash_transactions'), ('price_feed', 'market_prices')
         ) t(feed, table_name)
)
