-- In place of snapshot_days: same_day_runs
SELECT * REPLACE (DATE '2024-06-25' AS position_date)
FROM (
    SELECT * FROM fact_portfolio_position
    QUALIFY year(min(position_date) OVER (PARTITION BY account_id, account_since, security_id, security_since)) = 9999
)
