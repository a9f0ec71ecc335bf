-- In place of snapshot_days: incremental_runs
SELECT snapshot_day AS position_date, account_id, account_since, customer_id, customer_since, security_id,
       security_since, run_no,
       p.* EXCLUDE (position_date, account_id, account_since, customer_id, customer_since, security_id, security_since)
FROM fact_portfolio_position p
JOIN incremental_runs r ON r.sees_through = p.position_date
QUALIFY run_no = min(run_no) OVER (PARTITION BY snapshot_day, account_id, account_since, security_id, security_since)
