-- For the groups of the target runs, whether the recon id appears in five key columns.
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
runs AS (
    SELECT DISTINCT app_id FROM pp
    WHERE app_id IS NOT NULL AND recon_id = (SELECT recon_id FROM recon)
      AND cob_key = (SELECT cob_key FROM cob)
),
g AS (
    SELECT app_id AS spark_application_id, CAST(recon_id AS VARCHAR) AS dpp_recon_id,
           cob_key AS cob_date_key,
           CAST(max(coalesce(record_count, 0)) AS BIGINT) AS dpp_record_count,
           min(start_time) AS dpp_first_time,
           max(start_time) AS dpp_last_time
    FROM pp
    WHERE app_id IN (SELECT app_id FROM runs)
    GROUP BY app_id, CAST(recon_id AS VARCHAR), cob_key
)
SELECT g.*,
       CASE WHEN dpp_recon_id IN (SELECT trim(CAST(reconciliation_id AS VARCHAR)) FROM engine_runs
                                  WHERE reconciliation_id IS NOT NULL) THEN 'Y' ELSE 'N' END
           AS maps_to_engine_runs_reconciliation_id,
       CASE WHEN dpp_recon_id IN (SELECT trim(CAST(id AS VARCHAR)) FROM engine_runs
                                  WHERE id IS NOT NULL) THEN 'Y' ELSE 'N' END
           AS maps_to_engine_runs_id,
       CASE WHEN dpp_recon_id IN (SELECT trim(reconid) FROM recon_schedule
                                  WHERE reconid IS NOT NULL) THEN 'Y' ELSE 'N' END
           AS maps_to_recon_schedule_reconid,
       CASE WHEN dpp_recon_id IN (SELECT trim(CAST(recon_id AS VARCHAR)) FROM recon_registry
                                  WHERE recon_id IS NOT NULL) THEN 'Y' ELSE 'N' END
           AS maps_to_recon_registry_recon_id,
       CASE WHEN dpp_recon_id IN (SELECT trim(CAST(reconid AS VARCHAR)) FROM feed_config
                                  WHERE reconid IS NOT NULL) THEN 'Y' ELSE 'N' END
           AS maps_to_feed_config_reconid
FROM g
