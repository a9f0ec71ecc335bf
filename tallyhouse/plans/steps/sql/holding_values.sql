SELECT account_id, security_id, cost_basis_amount, market_value FROM valued_holdings
