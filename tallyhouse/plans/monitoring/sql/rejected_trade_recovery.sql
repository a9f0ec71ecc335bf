WITH rejections AS (
    SELECT trade_id, min(load_date) AS first_rejected_date, first(rejection_reason ORDER BY load_date) AS first_reason,
           count(*) AS times_rejected
    FROM daily_trades
    WHERE dq_status = 'REJECTED' AND trade_id IS NOT NULL
    GROUP BY trade_id
), followed AS (
    SELECT r.*, count(*) FILTER (v.load_date < first_rejected_date) > 0 AS valid_before,
           min(v.load_date) FILTER (v.load_date > first_rejected_date) AS recovered_date
    FROM rejections r
    LEFT JOIN daily_trades v ON v.trade_id = r.trade_id AND v.dq_status = 'VALID'
    GROUP BY ALL
)
SELECT *, (recovered_date - first_rejected_date)::INTEGER AS days_to_recover FROM followed
