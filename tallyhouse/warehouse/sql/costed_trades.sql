-- The current valid trades with their amounts.
SELECT *,
       quantity::DECIMAL(38, 4) * trade_price AS trade_value,
       if(trade_type = 'BUY', 1, -1) AS direction,
       if(trade_type = 'BUY', quantity, -quantity) AS signed_quantity,
       TRY_CAST(round(trade_value, 4) AS DECIMAL(18, 4)) AS gross_trade_amount,
       TRY_CAST(round(trade_value * brokerage_rate, 4) AS DECIMAL(18, 4)) AS brokerage_amount,
       TRY_CAST(round(trade_value * tax_rate, 4) AS DECIMAL(18, 4)) AS tax_amount,
       TRY_CAST(round(trade_value + direction * (trade_value * (brokerage_rate + tax_rate) + exchange_fee), 4)
                AS DECIMAL(18, 4)) AS net_trade_amount
FROM valid_trades
