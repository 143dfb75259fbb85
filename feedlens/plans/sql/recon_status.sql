-- Registry rows of the recons loaded by run application_1767225600000_0000002.
SELECT recon_id, rec_portal_id, recon_name, user_group, recon_status, created_by, created_ts,
       modified_by, modified_ts
FROM recon_registry
WHERE recon_id IN (
    SELECT recon_id FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
      AND recon_id IS NOT NULL)
