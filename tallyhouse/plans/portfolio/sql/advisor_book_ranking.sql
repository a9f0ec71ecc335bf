WITH worth AS (
    SELECT advisor_code, account_id, customer_id, coalesce(sum(market_value), 0) AS account_value
    FROM valid_accounts
    LEFT JOIN portfolio_valuation USING (account_id)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT advisor_code, count(*) AS accounts, count(DISTINCT customer_id) AS customers, sum(account_value) AS market_value,
       first(account_id ORDER BY account_value DESC, account_id) AS top_account_id,
       rank() OVER (ORDER BY sum(account_value) DESC) AS value_rank
FROM worth
GROUP BY advisor_code
