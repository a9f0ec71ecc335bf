WITH marked AS (
    SELECT *, CASE WHEN feed IS NOT NULL THEN coalesce(
        (SELECT max(end_time) FROM job_audit_log WHERE job_status = 'SUCCESS' AND source_object = folder),
        TIMESTAMP '1900-01-01') END AS watermark
    FROM landing_files
)
SELECT relative_path, source_file_name, feed, landing_time, watermark, CASE
    WHEN feed IS NULL THEN 'NO_FEED'
    WHEN source_file_name IN (SELECT l.source_file_name FROM loaded_files l WHERE l.feed = marked.feed) THEN 'LOADED'
    WHEN NOT is_first THEN 'REPEAT'
    WHEN landing_time <= watermark THEN 'BEHIND_WATERMARK'
    ELSE 'NEW'
END AS verdict
FROM marked
