SELECT s.trade_id, account_id, security_id, s.trade_date, s.quantity,
       count(*) AS buys, sum(b.quantity) AS bought_quantity, max(b.trade_date) AS last_buy_time
FROM valid_trades s
JOIN valid_trades b USING (account_id, security_id, trade_status)
WHERE trade_status = 'COMPLETED' AND s.trade_type = 'SELL' AND b.trade_type = 'BUY'
  AND b.trade_date BETWEEN s.trade_date - INTERVAL 30 MINUTE AND s.trade_date
GROUP BY ALL
