SELECT ['EXCHANGE', 'MONTH', NULL, 'CURRENCY'][grouping(month_start, venue) + 1] AS grain,
       trade_currency, month_start, venue AS exchange_code, count(*) AS trades,
       coalesce(sum(gross_trade_amount), 0) AS gross_trade_amount,
       coalesce(sum(brokerage_amount), 0) AS brokerage_amount,
       coalesce(sum(tax_amount), 0) AS tax_amount,
       sum(exchange_fee) AS exchange_fee
FROM (
    SELECT t.*, date_trunc('month', trade_date)::DATE AS month_start, coalesce(exchange_code, 'UNKNOWN') AS venue
    FROM costed_trades t
    LEFT JOIN valid_securities USING (security_id)
    WHERE trade_status = 'COMPLETED'
)
GROUP BY trade_currency, ROLLUP (month_start, venue)
