SELECT account_id, security_id, portfolio_weight_pct FROM valued_holdings
