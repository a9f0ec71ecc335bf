SELECT trade_id, o.load_date,
       o.trade_status AS old_status, n.trade_status AS new_status,
       o.quantity AS old_quantity, n.quantity AS new_quantity,
       o.trade_price AS old_price, n.trade_price AS new_price,
       o.net_trade_amount AS old_net_amount, n.net_trade_amount AS new_net_amount,
       n.net_trade_amount::DECIMAL(38, 4) - o.net_trade_amount AS net_difference
FROM fact_trade o
JOIN costed_trades n USING (trade_id)
WHERE old_status <> new_status OR old_quantity <> new_quantity OR old_price <> new_price
   OR old_net_amount IS DISTINCT FROM new_net_amount
