-- Per run named in load messages, loads since Monday 2026-03-23.
WITH m AS (
    SELECT *, nullif(regexp_extract(message, 'application_[0-9]+_[0-9]+'), '') AS spark_application_id
    FROM audit_log
    WHERE comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
      AND start_time >= TIMESTAMP '2026-03-23 00:00:00'
),
agg AS (
    SELECT spark_application_id,
           count(*) AS dpp_file_load_rows,
           count(DISTINCT recon_id) AS distinct_recon_count,
           count(DISTINCT replace(trim(cob_date), '-', '')) AS distinct_cob_count,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_dpp_record_count,
           CAST(max(coalesce(record_count, 0)) AS BIGINT) AS max_single_recon_record_count,
           min(start_time) AS first_dpp_audit_time,
           max(start_time) AS last_dpp_audit_time
    FROM m WHERE spark_application_id IS NOT NULL
    GROUP BY spark_application_id
),
s AS (
    SELECT *, date_diff('second', date_trunc('second', first_dpp_audit_time),
                        date_trunc('second', last_dpp_audit_time)) AS secs
    FROM agg
)
SELECT spark_application_id, dpp_file_load_rows, distinct_recon_count, distinct_cob_count,
       total_dpp_record_count, max_single_recon_record_count, first_dpp_audit_time,
       last_dpp_audit_time,
       CAST(sign(secs) * ((abs(secs) * 200 + 60) // 120) AS DOUBLE) / 100.0 AS dpp_audit_span_minutes
FROM s
