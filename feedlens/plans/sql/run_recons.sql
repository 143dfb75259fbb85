-- Per recon and business date loaded in run application_1767225600000_0000002.
WITH pp AS (
    SELECT * FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
),
agg AS (
    SELECT recon_id, max(recon_name) AS recon_name, cob_date, run_id,
           count(*) AS feed_file_row_count,
           count(DISTINCT file_name) AS distinct_file_count,
           count(DISTINCT file_type) AS distinct_file_type_count,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count,
           min(created_time) AS first_file_time,
           max(created_time) AS last_file_time,
           count(CASE WHEN upper(status) = 'SUCCESS' THEN 1 END) AS success_file_count,
           count(CASE WHEN upper(status) = 'FAILED' THEN 1 END) AS failed_file_count
    FROM pp GROUP BY recon_id, cob_date, run_id
),
s AS (
    SELECT *, date_diff('second', date_trunc('second', first_file_time),
                        date_trunc('second', last_file_time)) AS secs
    FROM agg
)
SELECT recon_id, recon_name, cob_date, run_id, feed_file_row_count, distinct_file_count,
       distinct_file_type_count, total_record_count, first_file_time, last_file_time,
       CAST(sign(secs) * ((abs(secs) * 200 + 60) // 120) AS DOUBLE) / 100.0 AS recon_span_minutes,
       success_file_count, failed_file_count,
       feed_file_row_count - success_file_count - failed_file_count AS other_status_count
FROM s
