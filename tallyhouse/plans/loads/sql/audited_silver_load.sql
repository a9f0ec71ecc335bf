-- Job ids and times differ from run to run and are left out.
SELECT feed, 'SILVER' AS layer_name, 'SUCCESS' AS job_status,
       (SELECT count(*) FROM delivered_rows d WHERE d.feed = f.feed) AS rows_processed,
       count(*) FILTER (dq_status = 'VALID') AS rows_inserted,
       count(*) FILTER (dq_status = 'REJECTED') AS rows_failed,
       (SELECT count(*) FROM delivered_rows d WHERE d.feed = f.feed) - count(dq_status) AS rows_dropped
FROM feed_layouts f
LEFT JOIN kept_verdicts USING (feed)
GROUP BY feed
