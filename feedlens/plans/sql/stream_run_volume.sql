-- Per run named in load messages, over all audit rows: loads, recons, records, first and last time.
WITH m AS (
    SELECT *, nullif(regexp_extract(message, 'application_[0-9]+_[0-9]+'), '') AS spark_application_id
    FROM audit_log WHERE comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
)
SELECT spark_application_id, count(*) AS dpp_file_load_rows,
       count(DISTINCT recon_id) AS distinct_recon_count,
       CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count,
       min(start_time) AS first_dpp_time, max(start_time) AS last_dpp_time
FROM m WHERE spark_application_id IS NOT NULL
GROUP BY spark_application_id
