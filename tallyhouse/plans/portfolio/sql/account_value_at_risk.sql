WITH moves AS (
    SELECT * FROM price_return_volatility WHERE gap_days <= 4 AND price_date <= DATE '2024-06-25'
), exposures AS (
    SELECT * FROM portfolio_valuation WHERE market_value <> 0
), outcomes AS (
    SELECT account_id, sum(market_value::DOUBLE * coalesce(price_return, 0)) AS profit
    FROM exposures
    JOIN (SELECT DISTINCT price_date FROM moves) ON true
    LEFT JOIN moves USING (security_id, price_date)
    GROUP BY account_id, price_date
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY profit) <= ceil(count(*)
        OVER (PARTITION BY account_id) / 20)
)
SELECT account_id, positions, -max(profit) AS value_at_risk, -avg(profit) AS expected_shortfall
FROM (SELECT account_id, count(*) AS positions FROM exposures GROUP BY account_id)
LEFT JOIN outcomes USING (account_id)
GROUP BY ALL
