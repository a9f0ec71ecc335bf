SELECT feed, landing_time::DATE AS landing_day, count(*) AS files,
       coalesce(sum(good), 0)::BIGINT AS rows_loaded, coalesce(sum(failed), 0)::BIGINT AS rows_failed,
       string_agg(DISTINCT first_error, '; ' ORDER BY first_error) AS first_errors
FROM landing_files
LEFT JOIN file_parse_counts USING (relative_path)
WHERE feed IS NOT NULL AND is_first
GROUP BY ALL
