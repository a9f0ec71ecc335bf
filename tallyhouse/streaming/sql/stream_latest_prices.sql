SELECT security_id, price_id, price_date, adjusted_close_price, price_currency, fx_rate_to_base, updated_at
FROM judged_market_prices
WHERE dq_status = 'VALID'
QUALIFY row_number() OVER (
    PARTITION BY security_id
    ORDER BY price_date DESC, updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
) = 1
