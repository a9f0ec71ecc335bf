-- The trade fact summed per snapshot day and combination of linked versions, with that day's quotes.
WITH quotes AS (
    SELECT position_date, p.security_id, s.effective_start_date, adjusted_close_price, fx_rate_to_base, price_currency
    FROM snapshot_days
    JOIN daily_market_prices p ON p.load_date = price_day AND dq_status = 'VALID'
    JOIN dim_security s ON s.security_id = p.security_id
        AND sees_through BETWEEN effective_start_date AND coalesce(effective_end_date, sees_through)
    QUALIFY price_date = max(price_date) OVER (PARTITION BY position_date, p.security_id)
)
SELECT d.position_date,
       if(account_since IS NULL, NULL, t.account_id) AS account_id, account_since, customer_id, customer_since,
       if(security_since IS NULL, NULL, t.security_id) AS security_id, security_since,
       (d.position_date, if(account_since IS NULL, NULL, t.account_id), account_since) AS portfolio,
       sum(if(trade_type = 'BUY', quantity, 0)) AS bought,
       sum(if(trade_type = 'SELL', quantity, 0)) AS sold,
       sum(if(trade_type = 'BUY', round(quantity::DECIMAL(38, 4) * trade_price, 4), 0)) AS paid,
       adjusted_close_price, fx_rate_to_base, price_currency
FROM snapshot_days d
JOIN fact_trade t ON t.load_date <= d.sees_through
LEFT JOIN quotes q
    ON q.position_date = d.position_date AND q.security_id = t.security_id AND q.effective_start_date = security_since
GROUP BY ALL
