-- One row per file. Only the first delivery of a base name in a feed is loaded.
SELECT *, row_number() OVER (PARTITION BY feed, source_file_name ORDER BY landing_time, relative_path) = 1 AS is_first
FROM (
    SELECT relative_path, split_part(relative_path, '/', -1) AS source_file_name, feed, folder,
           max(last_modified) AS landing_time
    FROM landing_records
    LEFT JOIN feed_layouts ON starts_with(relative_path, folder)
    GROUP BY ALL
)
