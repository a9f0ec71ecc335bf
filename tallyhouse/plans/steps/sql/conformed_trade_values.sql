SELECT trade_id, trade_date::DATE AS trade_date, round(trade_value, 4) AS trade_value FROM costed_trades
