SELECT job_id, job_name, layer_name, source_object, target_object,
       min(event_time) FILTER (NOT is_end) OVER (PARTITION BY job_id) AS start_time,
       max(event_time) FILTER (is_end) OVER (PARTITION BY job_id) AS end_time,
       rows_processed, rows_inserted, rows_updated, rows_failed, job_status, error_message, load_batch_id
FROM (SELECT *, job_status IN ('SUCCESS', 'FAILED') AS is_end FROM job_events)
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY if(is_end, event_time, NULL) DESC NULLS LAST, event_time, job_status
) = 1
