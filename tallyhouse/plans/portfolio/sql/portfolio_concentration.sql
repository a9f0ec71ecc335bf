SELECT account_id, count(*) AS holdings, sum(market_value) AS long_value,
       min(security_id) FILTER (place = 1) AS top_security_id, max(share) AS top_share,
       sum(share) FILTER (place <= 5) AS top5_share, sum(share * share) AS herfindahl_index
FROM (
    SELECT *, market_value::DOUBLE / sum(market_value) OVER (PARTITION BY account_id)::DOUBLE AS share,
           row_number() OVER (PARTITION BY account_id ORDER BY market_value DESC, security_id) AS place
    FROM portfolio_valuation
    WHERE market_value > 0
)
GROUP BY account_id
