-- Keyword report classify_archive_events: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(lower(line), 'rename') THEN 'RENAME'
            WHEN regexp_matches(lower(line), 'moving file|move') THEN 'MOVE'
            WHEN regexp_matches(lower(line), 'archive') THEN 'ARCHIVE'
            WHEN regexp_matches(lower(line), 'delete') THEN 'DELETE'
            WHEN regexp_matches(lower(line), '_peak_mode_processing') THEN 'PEAK_MODE_PROCESSING'
            ELSE 'HDFS_OTHER' END AS event_type,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:moving file|move|rename|archive|delete|_peak_mode_processing)')
