-- Every matching event label of each log line, in rule order.
SELECT log_id, line_no, list_filter([
    CASE WHEN regexp_matches(line, '(?i)processing file name') THEN 'FILE_PROCESSING_START' END,
    CASE WHEN regexp_matches(line, '(?i)Initializing DataFrame') THEN 'DATAFRAME_INIT' END,
    CASE WHEN regexp_matches(line, '(?i)filter processing completed|processDMW.*completed') THEN 'FILTER_DMW_COMPLETED' END,
    CASE WHEN regexp_matches(line, '(?i)parquet|savePrq|InsertIntoHadoopFsRelation|FileOutputCommitter') THEN 'PARQUET_WRITE' END,
    CASE WHEN regexp_matches(line, '(?i)DAGScheduler|Job [0-9]+|Job started|Job finished|Submitting job|ResultStage|ShuffleMapStage|SparkContext|SQLExecution|Stage [0-9]+') THEN 'SPARK_JOB_EVENT' END,
    CASE WHEN regexp_matches(line, '(?i)rename|moving file|moveFile|archive|_peak_mode_processing|delete') THEN 'HDFS_RENAME_MOVE_ARCHIVE' END,
    CASE WHEN regexp_matches(line, '(?i)kafka message.*SUCCESS|status[''"]?\s*[:=]\s*[''"]SUCCESS') THEN 'KAFKA_AUDIT_SUCCESS' END,
    CASE WHEN regexp_matches(line, '(?i)ERROR|Exception|FAILED') THEN 'FAILURE_ERROR' END,
    CASE WHEN regexp_matches(line, '(?i)completed|success|done') THEN 'COMPLETION' END
], lambda x: x IS NOT NULL) AS labels
FROM log_lines
