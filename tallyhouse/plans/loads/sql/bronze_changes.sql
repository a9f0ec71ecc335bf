-- The upserts of all six feeds, replayed one landing day at a time. The id is a feed's first field and the
-- timestamps are its last two. `is_final` marks the rows that no later batch replaced.
WITH RECURSIVE offered AS (
    SELECT feed, source_file_name, file_row_number, typed, landing_time::DATE AS load_date,
           typed[1] AS business_id, typed[-1]::TIMESTAMP AS updated_at,
           md5(texts[1] || texts[-2] || texts[-1]) AS record_hash
    FROM parsed_records
    JOIN landing_files USING (relative_path, feed)
    WHERE is_first AND error_field IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, load_date, business_id
        ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) = 1
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY feed, business_id ORDER BY load_date) AS turn FROM offered
), replay AS (
    SELECT *, true AS accepted, record_hash AS stored_hash FROM turns WHERE turn = 1 OR business_id IS NULL
    UNION ALL
    SELECT t.*, coalesce(t.record_hash <> r.stored_hash, false), if(t.record_hash <> r.stored_hash, t.record_hash,
        r.stored_hash)
    FROM replay r
    JOIN turns t ON t.feed = r.feed AND t.business_id = r.business_id AND t.turn = r.turn + 1
)
SELECT *, business_id IS NULL OR turn = max(turn) OVER (PARTITION BY feed, business_id) AS is_final
FROM replay
WHERE accepted
