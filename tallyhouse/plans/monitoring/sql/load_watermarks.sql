WITH marks AS (
    SELECT target_object,
           coalesce(max(end_time) FILTER (job_status = 'SUCCESS'), TIMESTAMP '1900-01-01') AS watermark
    FROM job_audit_log
    GROUP BY target_object
)
SELECT target_object, watermark,
       max(job_id) FILTER (job_status = 'SUCCESS' AND end_time = watermark) AS last_job_id,
       count(*) FILTER (job_status = 'FAILED' AND end_time > watermark) AS failed_since
FROM marks
JOIN job_audit_log USING (target_object)
GROUP BY ALL
