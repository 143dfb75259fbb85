-- Keyword report classify_write_paths: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(lower(line), 'parquet') THEN 'PARQUET'
            WHEN regexp_matches(lower(line), 'pqt') THEN 'PQT'
            WHEN regexp_matches(lower(line), 'write|save') THEN 'WRITE_SAVE'
            WHEN regexp_matches(lower(line), 'commit') THEN 'COMMIT'
            ELSE 'OTHER_WRITE' END AS event_type,
       coalesce(nullif(regexp_extract(line, 'hdfs://[^ ]+'), ''), nullif(regexp_extract(line, '/[^ ]+'), '')) AS path_or_file_hint,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:parquet|pqt|write|save|output path|target path|InsertIntoHadoopFsRelation|FileOutputCommitter|commit|committed|_temporary|part-)')
