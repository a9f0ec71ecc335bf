WITH units AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY account_id, security_id, trade_currency, trade_type ORDER BY trade_date, trade_id
    ) AS last_unit
    FROM valid_trades
    WHERE trade_status = 'COMPLETED' AND trade_id IS NOT NULL
), pairs AS (
    SELECT s.trade_id AS sell_trade_id, b.trade_id AS buy_trade_id, account_id, security_id, trade_currency,
           least(s.last_unit, b.last_unit) - greatest(s.last_unit - s.quantity, b.last_unit - b.quantity) AS shared,
           s.trade_price - b.trade_price AS margin, s.trade_date::DATE - b.trade_date::DATE AS days
    FROM units s
    JOIN units b USING (account_id, security_id, trade_currency)
    WHERE s.trade_type = 'SELL' AND b.trade_type = 'BUY'
)
SELECT * EXCLUDE (shared, margin, days), shared::DECIMAL(18, 4) AS quantity,
       round(shared * margin, 4) AS realized_gain, days::INTEGER AS holding_days
FROM pairs
WHERE shared > 0
