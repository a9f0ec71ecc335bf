SELECT *, if(first_end_time IS NULL, 'STUCK', 'SLOW') AS verdict
FROM (
    SELECT job_id, min(job_name) FILTER (NOT is_end) AS job_name, min(event_time) FILTER (NOT is_end) AS start_time,
           min(event_time) FILTER (is_end) AS first_end_time
    FROM (SELECT *, job_status IN ('SUCCESS', 'FAILED') AS is_end FROM job_events)
    GROUP BY job_id
)
WHERE coalesce(first_end_time, (SELECT max(event_time) FROM job_events)) > start_time + INTERVAL 300 SECOND
