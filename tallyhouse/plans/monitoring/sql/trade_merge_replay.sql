-- What the upsert makes of each load day's newest row per trade, replayed one day at a time.
WITH RECURSIVE offered AS (
    SELECT trade_id, load_timestamp::DATE AS load_date, updated_at,
           created_at::VARCHAR || '|' || updated_at::VARCHAR AS stamp
    FROM trade_feed
    QUALIFY row_number() OVER (
        PARTITION BY load_date, trade_id
            ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY load_date) AS turn FROM offered
), replay AS (
    SELECT trade_id, load_date, turn, 'INSERT' AS change_type, false AS went_back, stamp, updated_at
    FROM turns
    WHERE turn = 1 OR trade_id IS NULL
    UNION ALL
    SELECT t.trade_id, t.load_date, t.turn, if(t.stamp <> r.stamp, 'UPDATE', NULL),
           t.stamp <> r.stamp AND t.updated_at < r.updated_at,
           if(t.stamp <> r.stamp, t.stamp, r.stamp), if(t.stamp <> r.stamp, t.updated_at, r.updated_at)
    FROM replay r
    JOIN turns t ON t.trade_id = r.trade_id AND t.turn = r.turn + 1
)
SELECT trade_id, load_date, change_type, went_back FROM replay
