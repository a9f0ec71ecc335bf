SELECT * EXCLUDE (is_final, load_timestamp), load_timestamp::DATE AS load_date
FROM landed_market_prices
WHERE is_final
