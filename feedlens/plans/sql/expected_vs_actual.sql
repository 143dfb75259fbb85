-- Per recon loaded by run application_1767225600000_0000002: configured feeds beside actual loads.
WITH pp AS (
    SELECT * FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
),
actual AS (
    SELECT recon_id, max(recon_name) AS recon_name,
           count(*) AS actual_feed_file_rows,
           count(DISTINCT file_name) AS actual_distinct_file_count,
           count(DISTINCT file_type) AS actual_distinct_file_type_count,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS actual_total_record_count,
           min(created_time) AS first_file_time,
           max(created_time) AS last_file_time
    FROM pp GROUP BY recon_id
),
expected AS (
    SELECT reconid, count(DISTINCT feed_id) AS expected_feed_count,
           count(*) AS expected_file_pattern_count
    FROM feed_config GROUP BY reconid
),
s AS (
    SELECT a.*, e.expected_feed_count, e.expected_file_pattern_count,
           date_diff('second', date_trunc('second', first_file_time),
                     date_trunc('second', last_file_time)) AS secs
    FROM actual a LEFT JOIN expected e ON a.recon_id = e.reconid
)
SELECT CAST(recon_id AS VARCHAR) AS recon_id, recon_name,
       CAST(coalesce(expected_feed_count, 0) AS BIGINT) AS expected_feed_count,
       CAST(coalesce(expected_file_pattern_count, 0) AS BIGINT) AS expected_file_pattern_count,
       actual_feed_file_rows, actual_distinct_file_count, actual_distinct_file_type_count,
       actual_total_record_count, first_file_time, last_file_time,
       CAST(sign(secs) * ((abs(secs) * 200 + 60) // 120) AS DOUBLE) / 100.0 AS actual_recon_span_minutes
FROM s
