-- Per recon and status of the loads of run application_1767225600000_0000002.
SELECT recon_id, max(recon_name) AS recon_name, status,
       count(*) AS status_row_count,
       count(DISTINCT file_name) AS distinct_file_count,
       CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count,
       min(created_time) AS first_status_time,
       max(created_time) AS last_status_time
FROM audit_log
WHERE run_id = 'application_1767225600000_0000002'
  AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
GROUP BY recon_id, status
