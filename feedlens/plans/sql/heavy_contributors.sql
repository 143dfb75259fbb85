-- Every group of the runs that loaded the busiest recon on its busiest date, ranked by records.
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
           count(*) AS dpp_file_load_rows,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count,
           CAST(max(coalesce(record_count, 0)) AS BIGINT) AS max_record_count,
           min(start_time) AS first_dpp_time,
           max(start_time) AS last_dpp_time
    FROM pp
    WHERE app_id IN (SELECT app_id FROM runs)
    GROUP BY app_id, CAST(recon_id AS VARCHAR), cob_key
)
SELECT spark_application_id, dpp_recon_id, cob_date_key, dpp_file_load_rows, total_record_count,
       max_record_count,
       CAST(rank() OVER (ORDER BY total_record_count DESC) AS INTEGER) AS record_volume_rank,
       first_dpp_time, last_dpp_time
FROM g
