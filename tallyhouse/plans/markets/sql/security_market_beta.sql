SELECT security_id, count(*) AS observations,
       CASE WHEN min(market) < max(market) THEN regr_slope(price_return, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(price_return, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(price_return) < max(price_return)
            THEN corr(price_return, market) ** 2 END AS r_squared
FROM (SELECT *, median(price_return) OVER (PARTITION BY price_date) AS market FROM price_return_volatility
    WHERE gap_days <= 4)
GROUP BY security_id
HAVING count(*) >= 20
