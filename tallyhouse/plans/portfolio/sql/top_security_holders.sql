WITH held AS (
    SELECT security_id, customer_id, sum(signed_quantity) AS net_quantity
    FROM costed_trades
    JOIN valid_accounts USING (account_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
    HAVING net_quantity > 0
)
SELECT security_id,
       row_number() OVER (PARTITION BY security_id ORDER BY net_quantity DESC, customer_id)::INTEGER AS holder_rank,
       customer_id, net_quantity, net_quantity::DOUBLE / sum(net_quantity) OVER (PARTITION BY security_id)::DOUBLE
           AS share
FROM held
QUALIFY holder_rank <= 10
