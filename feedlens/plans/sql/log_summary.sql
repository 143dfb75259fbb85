-- Seven summary metrics per log.
WITH parsed AS ({{parsed_log_lines}}),
agg AS (
    SELECT log_id,
           count(*) AS total_log_lines_read,
           count(DISTINCT CASE WHEN len(labels) > 0 OR file_name IS NOT NULL THEN file_name END) AS distinct_files_seen,
           count(DISTINCT CASE WHEN len(labels) > 0 OR file_name IS NOT NULL THEN thread END) AS distinct_threads_seen,
           count(CASE WHEN list_contains(labels, 'SPARK_JOB_EVENT') THEN 1 END) AS spark_event_lines,
           count(CASE WHEN list_contains(labels, 'PARQUET_WRITE') THEN 1 END) AS parquet_write_event_lines,
           count(CASE WHEN len(labels) > 0 OR file_name IS NOT NULL THEN 1 END) AS relevant_event_lines
    FROM parsed GROUP BY log_id
)
SELECT log_id, 'input_log_file' AS metric, log_id AS value FROM agg
UNION ALL SELECT log_id, 'total_log_lines_read', CAST(total_log_lines_read AS VARCHAR) FROM agg
UNION ALL SELECT log_id, 'distinct_files_seen', CAST(distinct_files_seen AS VARCHAR) FROM agg
UNION ALL SELECT log_id, 'distinct_threads_seen', CAST(distinct_threads_seen AS VARCHAR) FROM agg
UNION ALL SELECT log_id, 'spark_event_lines', CAST(spark_event_lines AS VARCHAR) FROM agg
UNION ALL SELECT log_id, 'parquet_write_event_lines', CAST(parquet_write_event_lines AS VARCHAR) FROM agg
UNION ALL SELECT log_id, 'relevant_event_lines', CAST(relevant_event_lines AS VARCHAR) FROM agg
