-- Two runs, before and after the last day's load. Each is known by the last load day that it sees.
SELECT sees_through AS position_date, sees_through,
       (SELECT max(load_timestamp)::DATE FROM price_feed WHERE load_timestamp::DATE <= sees_through) AS price_day
FROM (VALUES (DATE '2024-06-24'), (DATE '9999-12-31')) AS runs(sees_through)
