WITH weeks AS (
    SELECT job_name, date_trunc('week', coalesce(start_time, end_time))::DATE AS week_start,
           count(*) AS jobs,
           count(*) FILTER (job_status = 'SUCCESS') AS succeeded,
           count(*) FILTER (job_status = 'FAILED') AS failed,
           count(*) FILTER (job_status NOT IN ('SUCCESS', 'FAILED')) AS unfinished,
           coalesce(sum(rows_processed) FILTER (job_status = 'SUCCESS'), 0)::BIGINT AS rows_processed,
           coalesce(sum(rows_failed) FILTER (job_status = 'SUCCESS'), 0)::BIGINT AS rows_failed,
           list_sort(list((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (end_time >= start_time)) AS took
    FROM job_audit_log
    GROUP BY ALL
)
SELECT * EXCLUDE (took), took[(len(took) + 1) // 2] AS median_seconds,
       took[(19 * len(took) + 19) // 20] AS p95_seconds, took[-1] AS max_seconds
FROM weeks
