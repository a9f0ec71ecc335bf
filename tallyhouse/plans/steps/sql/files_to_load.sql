SELECT relative_path, source_file_name, feed, landing_time
FROM new_landing_files
WHERE verdict IN ('NEW', 'BEHIND_WATERMARK')
