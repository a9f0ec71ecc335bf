SELECT trade_id, gross_trade_amount, brokerage_amount, tax_amount, net_trade_amount FROM costed_trades
