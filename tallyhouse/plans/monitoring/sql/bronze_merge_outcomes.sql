SELECT load_date, received, received - count(*) AS duplicates,
       count(*) FILTER (change_type = 'INSERT') AS inserted,
       count(*) FILTER (change_type = 'UPDATE') AS updated,
       count(*) FILTER (change_type IS NULL) AS ignored,
       count(*) FILTER (went_back) AS went_back,
       sum(inserted) OVER (ORDER BY load_date)::BIGINT AS table_rows
FROM trade_merge_replay
JOIN (SELECT load_timestamp::DATE AS load_date, count(*) AS received FROM trade_feed GROUP BY ALL) USING (load_date)
GROUP BY load_date, received
