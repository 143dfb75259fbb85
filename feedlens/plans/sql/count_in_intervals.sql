-- Per file of each log, job-scheduler lines between the file's start and completion.
WITH parsed AS ({{parsed_log_lines}}),
ev AS (
    SELECT log_id, line_no, file_name, unnest(CASE WHEN len(labels) = 0 THEN ['FILE_RELATED_UNKNOWN'] ELSE labels END) AS event_type, ts
    FROM parsed WHERE file_name IS NOT NULL
),
agg AS (
    SELECT log_id, file_name,
           min(CASE WHEN event_type = 'FILE_PROCESSING_START' THEN ts END) AS s_start,
           count(CASE WHEN event_type = 'FILE_PROCESSING_START' THEN 1 END) AS n_start,
           min(ts) AS s_any,
           max(CASE WHEN event_type IN ('FILTER_DMW_COMPLETED', 'KAFKA_AUDIT_SUCCESS', 'HDFS_RENAME_MOVE_ARCHIVE', 'COMPLETION') THEN ts END) AS c_max,
           count(CASE WHEN event_type IN ('FILTER_DMW_COMPLETED', 'KAFKA_AUDIT_SUCCESS', 'HDFS_RENAME_MOVE_ARCHIVE', 'COMPLETION') THEN 1 END) AS n_comp,
           count(CASE WHEN event_type IN ('FILTER_DMW_COMPLETED', 'KAFKA_AUDIT_SUCCESS', 'HDFS_RENAME_MOVE_ARCHIVE', 'COMPLETION') AND ts IS NULL THEN 1 END) AS c_nulls,
           max(ts) AS a_max,
           count(CASE WHEN ts IS NULL THEN 1 END) AS a_nulls
    FROM ev GROUP BY log_id, file_name
),
iv AS (
    SELECT log_id, file_name,
           CASE WHEN n_start > 0 THEN s_start ELSE s_any END AS s,
           CASE WHEN n_comp > 0 THEN (CASE WHEN c_nulls > 0 THEN NULL ELSE c_max END)
                ELSE (CASE WHEN a_nulls > 0 THEN NULL ELSE a_max END) END AS e
    FROM agg
),
jobs AS (
    SELECT log_id, ts FROM parsed WHERE list_contains(labels, 'SPARK_JOB_EVENT') AND ts IS NOT NULL
)
SELECT iv.log_id, iv.file_name,
       count(jobs.ts) AS job_lines
FROM iv LEFT JOIN jobs ON jobs.log_id = iv.log_id AND jobs.ts >= iv.s AND jobs.ts <= iv.e
GROUP BY iv.log_id, iv.file_name
