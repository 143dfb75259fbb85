-- Per component and status of all rows of run application_1767225600000_0000002.
WITH agg AS (
    SELECT run_id, comp_nm, status,
           count(*) AS row_count,
           count(DISTINCT recon_id) AS distinct_recon_count,
           count(DISTINCT file_name) AS distinct_file_count,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count,
           min(created_time) AS first_time,
           max(created_time) AS last_time
    FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
    GROUP BY run_id, comp_nm, status
),
s AS (
    SELECT *, date_diff('second', date_trunc('second', first_time), date_trunc('second', last_time)) AS secs
    FROM agg
)
SELECT run_id, comp_nm, status, row_count, distinct_recon_count, distinct_file_count,
       total_record_count, first_time, last_time,
       CAST(sign(secs) * ((abs(secs) * 200 + 60) // 120) AS DOUBLE) / 100.0 AS span_minutes
FROM s
