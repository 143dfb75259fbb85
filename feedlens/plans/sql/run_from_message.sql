-- Rows whose message names run application_1767225600000_0000002, per component and status.
WITH m AS (
    SELECT *, nullif(regexp_extract(message, 'application_[0-9]+_[0-9]+'), '') AS extracted_application_id
    FROM audit_log
    WHERE created_time >= TIMESTAMP '2026-01-01 00:00:00'
      AND created_time < TIMESTAMP '2026-04-01 00:00:00'
)
SELECT extracted_application_id, comp_nm, status,
       count(*) AS row_count,
       count(DISTINCT recon_id) AS distinct_recon_count,
       count(DISTINCT file_name) AS distinct_file_count,
       min(created_time) AS first_time,
       max(created_time) AS last_time
FROM m
WHERE extracted_application_id = 'application_1767225600000_0000002'
GROUP BY extracted_application_id, comp_nm, status
