WITH stages AS (
    SELECT feed, load_timestamp::DATE AS load_date, 'RECEIVED' AS stage
    FROM delivered_rows WHERE feed IN ('trade_feed', 'cash_feed')
    UNION ALL SELECT 'trade_feed', load_date, dq_status FROM daily_trades
    UNION ALL SELECT 'cash_feed', load_date, dq_status FROM daily_cash_transactions
    UNION ALL SELECT 'trade_feed', load_date, 'INSERTED' FROM first_valid_trades
    UNION ALL SELECT 'cash_feed', load_date, 'INSERTED' FROM first_valid_cash
)
SELECT feed, load_date,
       count(*) FILTER (stage = 'RECEIVED') AS received,
       received - count(*) FILTER (stage IN ('VALID', 'REJECTED')) AS duplicates,
       count(*) FILTER (stage = 'REJECTED') AS rejected,
       count(*) FILTER (stage = 'VALID') - count(*) FILTER (stage = 'INSERTED') AS already_stored,
       count(*) FILTER (stage = 'INSERTED') AS inserted,
       sum(inserted) OVER (PARTITION BY feed ORDER BY load_date)::BIGINT AS fact_rows
FROM stages
GROUP BY feed, load_date
