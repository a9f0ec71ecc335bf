SELECT security_id, trade_currency, trade_date::DATE AS trade_day,
       first(trade_price ORDER BY trade_date, trade_id NULLS FIRST) AS open_price,
       max(trade_price) AS high_price,
       min(trade_price) AS low_price,
       last(trade_price ORDER BY trade_date, trade_id NULLS FIRST) AS close_price,
       count(*) AS trades, sum(quantity) AS volume, sum(trade_value)::DOUBLE / sum(quantity)::DOUBLE AS vwap
FROM costed_trades
WHERE trade_status = 'COMPLETED'
GROUP BY ALL
