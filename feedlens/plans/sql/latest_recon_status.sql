-- Newest history row of each recon loaded by run application_1767225600000_0000002.
WITH h AS (
    SELECT *, row_number() OVER (
        PARTITION BY recon_id
        ORDER BY coalesce(modified_ts, created_ts) DESC NULLS LAST,
                 rec_portal_id DESC NULLS LAST, recon_status DESC NULLS LAST) AS rn
    FROM recon_history
    WHERE recon_id IN (
        SELECT recon_id FROM audit_log
        WHERE run_id = 'application_1767225600000_0000002'
          AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
          AND recon_id IS NOT NULL)
)
SELECT recon_id, rec_portal_id, recon_name, user_group, recon_status, created_by, created_ts,
       modified_by, modified_ts
FROM h WHERE rn = 1
