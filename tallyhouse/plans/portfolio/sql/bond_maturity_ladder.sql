SELECT account_id, currency, year(maturity_date)::INTEGER AS maturity_year, count(*) AS bonds,
       sum(round(held * face_value, 4)) AS principal,
       sum(round(held * face_value * coalesce(coupon_rate, 0) * 0.01, 4)) AS annual_coupon,
       min(maturity_date) AS next_maturity
FROM (SELECT account_id, security_id, sum(signed_quantity) AS held FROM costed_trades GROUP BY ALL)
JOIN valid_securities USING (security_id)
WHERE held > 0 AND security_type = 'BOND' AND maturity_date > DATE '2024-06-25'
GROUP BY ALL
