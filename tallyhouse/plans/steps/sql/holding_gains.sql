SELECT account_id, security_id, unrealized_gain_loss, unrealized_gain_loss_pct FROM valued_holdings
