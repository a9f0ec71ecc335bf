SELECT feed, source_file_name, min(load_timestamp) AS loaded_at, count(*) AS rows_loaded,
       max(file_row_number) - min(file_row_number) + 1 - count(*) AS rows_skipped,
       count(*) FILTER (id IS NULL) AS rows_without_id,
       count(id) FILTER (age = 1) AS rows_current
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY feed, id ORDER BY updated_at DESC NULLS LAST, source_file_name DESC, file_row_number DESC
    ) AS age
    FROM (SELECT DISTINCT * FROM delivered_rows)
)
GROUP BY ALL
