SELECT * EXCLUDE (is_final, load_timestamp), load_timestamp::DATE AS load_date
FROM landed_accounts
WHERE is_final
