-- When a snapshot is taken, up to which load day it sees the warehouse, and which day's prices it uses.
SELECT DATE '2024-06-25' AS position_date, DATE '9999-12-31' AS sees_through,
       (SELECT max(load_timestamp)::DATE FROM price_feed) AS price_day
