WITH snapshot AS (
    SELECT account_id, count(*) - count(price_currency) AS unpriced,
           sum(TRY_CAST(round((bought - sold) * adjusted_close_price * fx_rate_to_base, 4) AS DECIMAL(18, 4))) AS worth
    FROM version_holdings
    GROUP BY account_id
), latest AS (
    SELECT account_id, sum(market_value) AS worth FROM portfolio_valuation GROUP BY account_id
)
SELECT account_id, coalesce(unpriced, 0) AS unpriced_positions, coalesce(s.worth, 0) AS snapshot_value,
       coalesce(l.worth, 0) AS latest_value, latest_value - snapshot_value AS gap
FROM snapshot s
FULL JOIN latest l USING (account_id)
WHERE gap <> 0
