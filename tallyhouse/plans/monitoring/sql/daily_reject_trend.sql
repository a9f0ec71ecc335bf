WITH batches AS (
    SELECT 'customer_feed' AS feed, load_date, dq_status, rejection_reason FROM daily_customers
    UNION ALL SELECT 'account_feed', load_date, dq_status, rejection_reason FROM daily_accounts
    UNION ALL SELECT 'security_feed', load_date, dq_status, rejection_reason FROM daily_securities
    UNION ALL SELECT 'trade_feed', load_date, dq_status, rejection_reason FROM daily_trades
    UNION ALL SELECT 'cash_feed', load_date, dq_status, rejection_reason FROM daily_cash_transactions
    UNION ALL SELECT 'price_feed', load_date, dq_status, rejection_reason FROM daily_market_prices
)
SELECT feed, load_date, coalesce(rejection_reason, 'NO_REASON') AS reason, count(*) AS rejected, batch_rows,
       count(*) / batch_rows AS reject_rate
FROM (SELECT *, count(*) OVER (PARTITION BY feed, load_date) AS batch_rows FROM batches)
WHERE dq_status = 'REJECTED'
GROUP BY feed, load_date, rejection_reason, batch_rows
