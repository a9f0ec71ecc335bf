SELECT trade_id, account_id, security_id, signed_quantity FROM costed_trades
