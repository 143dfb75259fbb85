-- Every file-load row of run application_1767225600000_0000002.
SELECT run_id, recon_id, recon_name, cob_date, comp_nm, status, file_name, file_type,
       record_count, created_time, message
FROM audit_log
WHERE run_id = 'application_1767225600000_0000002'
  AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
ORDER BY created_time, recon_id, file_name
