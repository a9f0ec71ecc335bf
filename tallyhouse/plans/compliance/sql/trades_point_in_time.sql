SELECT trade_id, trade_day, t.account_id, t.security_id, a.account_status, a.customer_id, c.email AS customer_email,
       s.exchange_code, coalesce(a.account_status IN ('CLOSED', 'SUSPENDED'), false) AS blocked
FROM (SELECT *, trade_date::DATE AS trade_day FROM valid_trades) t
ASOF LEFT JOIN dim_account a ON t.account_id = a.account_id AND trade_day >= a.effective_start_date
ASOF LEFT JOIN dim_customer c ON a.customer_id = c.customer_id AND trade_day >= c.effective_start_date
ASOF LEFT JOIN dim_security s ON t.security_id = s.security_id AND trade_day >= s.effective_start_date
