SELECT account_id, security_id, TRY_CAST(bought AS DECIMAL(18, 4)) AS bought, TRY_CAST(sold AS DECIMAL(18, 4)) AS sold,
       TRY_CAST(paid AS DECIMAL(18, 4)) AS paid
FROM priced_holdings
