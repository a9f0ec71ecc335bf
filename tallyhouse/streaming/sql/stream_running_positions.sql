SELECT account_id, security_id, count(*) AS trades,
       sum(if(trade_type = 'BUY', quantity, 0)) AS total_buy_quantity,
       sum(if(trade_type = 'SELL', quantity, 0)) AS total_sell_quantity,
       sum(signed_quantity) AS net_quantity
FROM costed_trades
GROUP BY ALL
