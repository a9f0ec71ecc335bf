SELECT source_object,
       coalesce(max(end_time) FILTER (job_status = 'SUCCESS'), TIMESTAMP '1900-01-01') AS watermark,
       last(job_id ORDER BY end_time, job_id) FILTER (job_status = 'SUCCESS') AS last_job_id
FROM job_audit_log
GROUP BY source_object
