WITH calendar AS (
    SELECT account_id, currency, opened,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT account_id, currency, min(ledger_date) AS opened FROM running_cash_balance GROUP BY ALL)
), day_ends AS (
    SELECT c.*, coalesce(balance, 0) AS day_end,
           if(ledger_date = day, entries, 0) AS booked,
           if(ledger_date = day, cash_flow, 0) AS cash,
           if(ledger_date = day, trade_flow, 0) AS settled
    FROM calendar c
    ASOF LEFT JOIN running_cash_balance l ON c.account_id = l.account_id AND c.currency = l.currency
        AND day >= ledger_date
)
SELECT account_id, currency, date_trunc('month', day)::DATE AS month_start,
       first(day_end - cash - settled ORDER BY day) AS opening_balance,
       sum(booked)::BIGINT AS entries, sum(cash) AS cash_flow, sum(settled) AS trade_flow,
       last(day_end ORDER BY day) AS closing_balance, min(day_end) AS lowest_balance,
       count(*) FILTER (day_end < 0)::INTEGER AS overdrawn_days
FROM day_ends
WHERE opened <= last_day(day)
GROUP BY ALL
