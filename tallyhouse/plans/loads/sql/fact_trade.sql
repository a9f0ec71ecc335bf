SELECT trade_id, load_date,
       t.account_id, a.effective_start_date AS account_since,
       c.customer_id, c.effective_start_date AS customer_since,
       t.security_id, s.effective_start_date AS security_since,
       trade_date::DATE AS trade_date, settlement_date, trade_type, quantity, trade_price,
       TRY_CAST(round(gross, 4) AS DECIMAL(18, 4)) AS gross_trade_amount,
       TRY_CAST(round(gross * brokerage_rate, 4) AS DECIMAL(18, 4)) AS brokerage_amount,
       TRY_CAST(round(gross * tax_rate, 4) AS DECIMAL(18, 4)) AS tax_amount,
       exchange_fee,
       TRY_CAST(round(gross + if(trade_type = 'BUY', 1,
           -1) * (gross * brokerage_rate + gross * tax_rate + exchange_fee), 4)
                AS DECIMAL(18, 4)) AS net_trade_amount,
       if(trade_type = 'BUY', quantity, -quantity) AS signed_quantity,
       trade_currency, trade_status
FROM (SELECT *, quantity::DECIMAL(38, 4) * trade_price AS gross FROM first_valid_trades) t
ASOF LEFT JOIN dim_account a ON t.account_id = a.account_id AND load_date >= a.effective_start_date
ASOF LEFT JOIN dim_customer c ON a.customer_id = c.customer_id AND load_date >= c.effective_start_date
ASOF LEFT JOIN dim_security s ON t.security_id = s.security_id AND load_date >= s.effective_start_date
