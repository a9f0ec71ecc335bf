SELECT * FROM valued_holdings
