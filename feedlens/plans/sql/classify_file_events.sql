-- Keyword report classify_file_events: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(line, 'processing file name: [^ ]') THEN 'PROCESSING_START'
            WHEN regexp_matches(line, 'filter processing completed') THEN 'FILTER_PROCESSING_COMPLETED'
            WHEN regexp_matches(line, 'kafka message') THEN 'KAFKA_AUDIT'
            WHEN regexp_matches(lower(line), 'moving file') THEN 'HDFS_MOVE_ARCHIVE'
            WHEN regexp_matches(lower(line), 'parquet|write|save') THEN 'PARQUET_WRITE_OR_SAVE'
            WHEN regexp_matches(lower(line), 'dagscheduler|job|stage|sparkcontext') THEN 'SPARK_JOB_STAGE_EVENT'
            WHEN regexp_matches(lower(line), 'success') THEN 'SUCCESS'
            WHEN regexp_matches(lower(line), 'fail|error|exception') THEN 'FAILED_OR_ERROR'
            ELSE 'OTHER' END AS event_type,
       CASE
            WHEN regexp_matches(line, 'processing file name: [^ ]') THEN nullif(regexp_extract(line, 'processing file name: ([^ ]+)', 1), '')
            WHEN regexp_matches(line, 'filter processing completed') THEN list_filter(regexp_extract_all(line, '\[([^\]]+)\]', 1), lambda x: NOT regexp_full_match(x, 'T-[0-9]+'))[1]
            WHEN regexp_matches(line, 'kafka message') THEN nullif(regexp_extract(line, '"file_name":"([^"]+)"', 1), '')
            WHEN regexp_matches(lower(line), 'moving file') THEN nullif(regexp_extract(line, '/[^ ]+'), '')
            WHEN regexp_matches(lower(line), 'parquet|write|save') THEN NULL
            WHEN regexp_matches(lower(line), 'dagscheduler|job|stage|sparkcontext') THEN NULL
            WHEN regexp_matches(lower(line), 'success') THEN NULL
            WHEN regexp_matches(lower(line), 'fail|error|exception') THEN NULL
            ELSE NULL END AS file_name,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:processing file name|filter processing completed|kafka message|moving file|archive|parquet|write|save|DAGScheduler|Job|Stage|SparkContext|processFile|SUCCESS|FAILED)')
