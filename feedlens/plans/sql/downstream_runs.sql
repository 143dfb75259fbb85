-- For the groups of the target runs, engine runs of the recon starting within 12 hours of the first load.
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
SELECT g.spark_application_id, g.dpp_recon_id, g.cob_date_key, g.dpp_record_count,
       g.dpp_first_time, g.dpp_last_time,
       e.id AS engine_run_id, e.reconciliation_id, e.reconname, e.recontype, e.runstatus,
       e.starttime AS reconengine_starttime, e.endtime AS reconengine_endtime,
       e.leftsrcfile, e.rightsrcfile, e.leftrecordcount, e.rightrecordcount, e.loadid,
       e.triggerid, e.message
FROM g
LEFT JOIN engine_runs e
  ON CAST(e.reconciliation_id AS VARCHAR) = g.dpp_recon_id
 AND e.starttime >= g.dpp_first_time
 AND e.starttime < g.dpp_first_time + INTERVAL 12 HOUR
