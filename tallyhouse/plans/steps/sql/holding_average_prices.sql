SELECT account_id, security_id, average_buy_price FROM valued_holdings
