-- Three runs, each known by the last load day that it sees, and the day whose snapshot it takes.
SELECT *, sees_through AS position_date,
       (SELECT max(load_timestamp)::DATE FROM price_feed WHERE load_timestamp::DATE <= sees_through) AS price_day
FROM (VALUES
    (1, DATE '2024-06-23', DATE '2024-06-24'),
    (2, DATE '2024-06-24', DATE '2024-06-24'),
    (3, DATE '9999-12-31', DATE '2024-06-25')
) AS runs(run_no, sees_through, snapshot_day)
