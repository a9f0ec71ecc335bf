WITH labelled AS (
    SELECT coalesce(risk_profile, 'UNKNOWN') AS risk, coalesce(asset_class, 'UNKNOWN')
        AS class, account_id, market_value
    FROM portfolio_valuation
    LEFT JOIN valid_securities USING (security_id)
    LEFT JOIN valid_accounts USING (account_id)
    LEFT JOIN valid_customers USING (customer_id)
    WHERE net_quantity <> 0
)
SELECT coalesce(risk, 'ALL') AS risk_profile, coalesce(class, 'ALL') AS asset_class,
       count(*) AS positions, count(DISTINCT account_id) AS accounts,
       sum(greatest(market_value, 0)) AS long_value, sum(least(market_value, 0)) AS short_value
FROM labelled
GROUP BY CUBE (risk, class)
HAVING count(*) > 0
