SELECT position_date, account_id, count(*) AS positions,
       coalesce(sum(market_value), 0) AS market_value,
       coalesce(sum(cost_basis_amount), 0) AS cost_basis_amount,
       coalesce(sum(unrealized_gain_loss), 0) AS unrealized_gain_loss
FROM refresh_warehouse
GROUP BY ALL
