-- Each account's holding of each security with its latest quote. Weights are taken within a portfolio.
SELECT account_id AS portfolio, account_id, security_id,
       sum(if(trade_type = 'BUY', quantity, 0)) AS bought,
       sum(if(trade_type = 'SELL', quantity, 0)) AS sold,
       sum(if(trade_type = 'BUY', round(trade_value, 4), 0)) AS paid,
       adjusted_close_price, fx_rate_to_base, price_currency
FROM costed_trades
LEFT JOIN latest_prices USING (security_id)
GROUP BY ALL
