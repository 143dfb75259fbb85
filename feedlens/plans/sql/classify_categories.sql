-- Keyword report classify_categories: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(lower(line), 'processing file name|processfile') THEN 'FILE_PROCESSING'
            WHEN regexp_matches(lower(line), 'transform|dmw|filter|aggregation|generatedfeed|xml') THEN 'TRANSFORMATION_FILTER'
            WHEN regexp_matches(lower(line), 'parquet|pqt|write|save|commit') THEN 'PARQUET_WRITE'
            WHEN regexp_matches(lower(line), 'dagscheduler|job|stage|sparkcontext|executor|task|shuffle|spill|gc') THEN 'SPARK_EVENT'
            WHEN regexp_matches(lower(line), 'archive|move|rename|delete|copy') THEN 'HDFS_ARCHIVE_MOVE'
            WHEN regexp_matches(lower(line), 'kafka|audit|insert') THEN 'KAFKA_AUDIT'
            WHEN regexp_matches(lower(line), 'file size|filesize|bytes|record_count|record count|records') THEN 'SIZE_RECORD'
            WHEN regexp_matches(lower(line), 'exception|error|failed') THEN 'ERROR_FAILURE'
            ELSE 'OTHER_RELEVANT' END AS category,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:processing file name|processFile|recon_id|reconid|recon name|file size|filesize|bytes|record_count|record count|records|transform|dmw|filter|aggregation|generatedfeed|xml|parquet|pqt|write|save|output path|target path|InsertIntoHadoopFsRelation|FileOutputCommitter|commit|archive|moving file|kafka message|audit|shuffle|spill|GC|executor|DAGScheduler|Job|Stage|Exception|ERROR|FAILED|SUCCESS)')
