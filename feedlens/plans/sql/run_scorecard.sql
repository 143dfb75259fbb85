-- Per recon and business date of run application_1767225600000_0000002: actuals, expectations, verdict.
WITH pp AS (
    SELECT * FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
),
actual AS (
    SELECT recon_id, cob_date, max(recon_name) AS recon_name,
           count(*) AS actual_feed_file_rows,
           count(DISTINCT file_name) AS actual_distinct_file_count,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS actual_total_record_count,
           min(created_time) AS first_file_time,
           max(created_time) AS last_file_time,
           count(CASE WHEN upper(status) = 'SUCCESS' THEN 1 END) AS success_count,
           count(CASE WHEN upper(status) = 'FAILED' THEN 1 END) AS failed_count
    FROM pp GROUP BY recon_id, cob_date
),
expected AS (
    SELECT reconid, count(DISTINCT feed_id) AS expected_feed_count,
           count(*) AS expected_file_pattern_count
    FROM feed_config GROUP BY reconid
),
s AS (
    SELECT a.*, r.rec_portal_id, r.user_group, r.recon_status,
           e.expected_feed_count, e.expected_file_pattern_count,
           date_diff('second', date_trunc('second', first_file_time),
                     date_trunc('second', last_file_time)) AS secs
    FROM actual a
    LEFT JOIN recon_registry r ON a.recon_id = r.recon_id
    LEFT JOIN expected e ON a.recon_id = e.reconid
)
SELECT 'application_1767225600000_0000002' AS run_id, CAST(recon_id AS VARCHAR) AS recon_id,
       recon_name, rec_portal_id, user_group, recon_status, cob_date,
       CAST(coalesce(expected_feed_count, 0) AS BIGINT) AS expected_feed_count,
       CAST(coalesce(expected_file_pattern_count, 0) AS BIGINT) AS expected_file_pattern_count,
       actual_feed_file_rows, actual_distinct_file_count, actual_total_record_count,
       first_file_time, last_file_time,
       CAST(sign(secs) * ((abs(secs) * 200 + 60) // 120) AS DOUBLE) / 100.0 AS dpp_span_minutes,
       success_count, failed_count,
       CASE WHEN failed_count > 0 THEN 'HAS_FAILURE'
            WHEN success_count = actual_feed_file_rows THEN 'ALL_SUCCESS'
            ELSE 'CHECK_STATUS' END AS app_recon_result
FROM s
