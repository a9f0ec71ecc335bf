SELECT v.security_id, security_since, count(*) AS trades, sum(signed_quantity) AS net_quantity, CASE
    WHEN security_since IS NULL THEN 'UNLINKED'
    WHEN NOT is_current THEN 'EXPIRED'
    WHEN price_date IS NULL THEN 'NO_QUOTE'
    ELSE 'PRICED'
END AS price_status, price_date, adjusted_close_price, price_currency, fx_rate_to_base
FROM fact_trade t
LEFT JOIN security_version_quotes v ON v.security_id = t.security_id AND effective_start_date = security_since
GROUP BY ALL
