-- In place of priced_holdings: rerun_holdings
SELECT DATE '2024-06-25' AS position_date, account_id, security_id, run_no,
       net_quantity, market_price, market_value, portfolio_weight_pct
FROM valued_holdings
QUALIFY run_no = min(run_no) OVER (PARTITION BY account_id, security_id)
