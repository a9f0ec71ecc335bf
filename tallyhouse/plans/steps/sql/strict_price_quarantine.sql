SELECT price_id, load_date,
       coalesce(rejection_reason, if(close_price NOT BETWEEN low_price AND high_price, 'CLOSE_OUTSIDE_RANGE', NULL))
           AS rejection_reason
FROM daily_market_prices
WHERE dq_status = 'REJECTED' OR close_price NOT BETWEEN low_price AND high_price
