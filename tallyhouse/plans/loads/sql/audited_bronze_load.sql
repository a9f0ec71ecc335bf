-- Ids and times of the jobs are left out.
WITH written AS (
    SELECT feed, load_date, count(*) AS changed, count(*) FILTER (turn = 1 OR business_id IS NULL) AS inserted
    FROM bronze_changes
    GROUP BY ALL
)
SELECT s.feed, landing_day AS load_date, 'SUCCESS' AS job_status, rows_loaded AS rows_processed,
       coalesce(inserted, 0) AS rows_inserted, coalesce(changed - inserted, 0) AS rows_updated, rows_failed,
       first_errors AS error_message
FROM landing_load_summary s
LEFT JOIN written w ON w.feed = s.feed AND w.load_date = landing_day
