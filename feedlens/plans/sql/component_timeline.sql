-- Component events, any run, of the recons loaded by run application_1767225600000_0000002.
SELECT audit_seq, recon_id, recon_name, cob_date, comp_nm, status, run_id, file_name, file_type,
       record_count, created_time, message
FROM audit_log
WHERE created_time >= TIMESTAMP '2026-01-01 00:00:00'
  AND created_time < TIMESTAMP '2026-04-01 00:00:00'
  AND comp_nm IN ('DataConnector', 'DataMerger', 'DataPreProcessor', 'CorePreProcessor',
                  'ReconSchedule', 'ReconScheduler', 'ReconLauncher', 'ReconEngine')
  AND recon_id IN (
    SELECT recon_id FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
      AND recon_id IS NOT NULL)
