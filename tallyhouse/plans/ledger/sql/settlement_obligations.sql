SELECT settlement_date, security_id, trade_currency, count(*) AS trades,
       count(*) FILTER (trade_status = 'PENDING') AS pending_trades, count(DISTINCT account_id) AS accounts,
       sum(signed_quantity) AS net_quantity, sum(-direction * round(trade_value, 4)) AS net_cash
FROM costed_trades
WHERE trade_status IN ('COMPLETED', 'PENDING')
GROUP BY ALL
