-- Configured file patterns of the recons loaded by run application_1767225600000_0000002.
SELECT reconid, feed_id, filepattern, src_system_name, delimiter, filetype, created_time,
       modified_time
FROM feed_config
WHERE reconid IN (
    SELECT recon_id FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
      AND recon_id IS NOT NULL)
