SELECT account_id, trade_currency, count(*) AS trades, min(settlement_date) AS oldest_settlement_date,
       sum(if(overdue <= 7, round(trade_value, 4), 0)) AS up_to_7_days,
       sum(if(overdue > 7 AND overdue <= 30, round(trade_value, 4), 0)) AS up_to_30_days,
       sum(if(overdue > 30, round(trade_value, 4), 0)) AS over_30_days
FROM (SELECT *, DATE '2024-06-25' - settlement_date AS overdue FROM costed_trades)
WHERE trade_status = 'PENDING' AND overdue > 0
GROUP BY ALL
