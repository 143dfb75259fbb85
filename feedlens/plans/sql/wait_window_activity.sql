-- Loads of all recons between the target recon's first merge success and its first load success.
WITH pp AS (
    SELECT *, nullif(regexp_extract(message, 'application_[0-9]+_[0-9]+'), '') AS app_id,
           replace(trim(cob_date), '-', '') AS cob_key
    FROM audit_log
    WHERE comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
),
recon AS (
    SELECT recon_id FROM audit_log WHERE recon_id IS NOT NULL
    GROUP BY recon_id ORDER BY count(*) DESC, recon_id LIMIT 1
),
cob AS (
    SELECT cob_key FROM pp
    WHERE app_id IS NOT NULL AND cob_key IS NOT NULL AND recon_id = (SELECT recon_id FROM recon)
    GROUP BY cob_key ORDER BY count(*) DESC, cob_key LIMIT 1
),
target AS (
    SELECT * FROM audit_log
    WHERE recon_id = (SELECT recon_id FROM recon)
      AND replace(cob_date, '-', '') = (SELECT cob_key FROM cob)
),
bounds AS (
    SELECT min(CASE WHEN comp_nm = 'DataMerger' AND status = 'SUCCESS' THEN start_time END) AS lo,
           min(CASE WHEN comp_nm IN ('DataPreProcessor', 'CorePreProcessor') AND status = 'SUCCESS'
                    THEN start_time END) AS hi
    FROM target
)
SELECT a.audit_seq, a.comp_nm, a.recon_id, a.cob_date, a.start_time, a.status, a.record_count,
       a.message
FROM audit_log a, bounds b
WHERE a.comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
  AND a.start_time >= b.lo AND a.start_time <= b.hi
