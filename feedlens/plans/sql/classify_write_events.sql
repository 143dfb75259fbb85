-- Keyword report classify_write_events: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(lower(line), 'parquet') THEN 'PARQUET'
            WHEN regexp_matches(lower(line), 'write|save') THEN 'WRITE_SAVE'
            WHEN regexp_matches(lower(line), 'commit') THEN 'COMMIT'
            ELSE 'WRITE_OTHER' END AS event_type,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:parquet|write|save|InsertIntoHadoopFsRelation|FileOutputCommitter|commit)')
