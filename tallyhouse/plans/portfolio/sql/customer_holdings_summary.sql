SELECT c.customer_id, risk_profile,
       count(DISTINCT a.account_id) AS accounts,
       count(DISTINCT a.account_id) FILTER (account_status = 'ACTIVE') AS active_accounts,
       count(*) FILTER (net_quantity <> 0) AS open_positions,
       count(DISTINCT security_id) FILTER (net_quantity <> 0) AS securities,
       coalesce(sum(market_value), 0) AS market_value,
       coalesce(sum(unrealized_gain_loss), 0) AS unrealized_gain_loss
FROM valid_customers c
LEFT JOIN valid_accounts a ON a.customer_id = c.customer_id
LEFT JOIN portfolio_valuation v ON v.account_id = a.account_id
WHERE c.customer_id IS NOT NULL
GROUP BY ALL
