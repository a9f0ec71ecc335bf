SELECT trade_id, account_id, t.security_id, trade_date, trade_price, price_date,
       if(trade_price > high_price, 'ABOVE', 'BELOW') AS side,
       trade_price::DOUBLE / if(trade_price > high_price, high_price, low_price)::DOUBLE - 1 AS deviation
FROM valid_trades t
ASOF JOIN valid_market_prices p ON t.security_id = p.security_id AND trade_date::DATE >= price_date
WHERE trade_date::DATE - price_date <= 5 AND trade_currency = price_currency
  AND trade_price NOT BETWEEN low_price::DECIMAL(38, 6) * 0.95 AND high_price::DECIMAL(38, 6) * 1.05
