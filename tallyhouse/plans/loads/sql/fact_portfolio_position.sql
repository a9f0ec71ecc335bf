-- In place of priced_holdings: version_holdings
SELECT * FROM valued_holdings
