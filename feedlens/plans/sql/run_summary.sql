-- One-row load summary of run application_1767225600000_0000002.
WITH pp AS (
    SELECT * FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
),
agg AS (
    SELECT run_id,
           count(*) AS audit_row_count,
           count(DISTINCT recon_id) AS distinct_recon_count,
           count(DISTINCT file_name) AS distinct_file_count,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count,
           min(created_time) AS first_audit_time,
           max(created_time) AS last_audit_time
    FROM pp GROUP BY run_id
),
s AS (
    SELECT *, date_diff('second', date_trunc('second', first_audit_time),
                        date_trunc('second', last_audit_time)) AS secs
    FROM agg
)
SELECT run_id, audit_row_count, distinct_recon_count, distinct_file_count, total_record_count,
       first_audit_time, last_audit_time,
       CAST(sign(secs) * ((abs(secs) * 200 + 60) // 120) AS DOUBLE) / 100.0 AS app_span_minutes,
       CAST(sign(secs) * ((abs(secs) * 200 + 3600) // 7200) AS DOUBLE) / 100.0 AS app_span_hours
FROM s
