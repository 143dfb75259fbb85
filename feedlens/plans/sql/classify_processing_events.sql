-- Keyword report classify_processing_events: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(line, 'processing file name: [^ ]') THEN 'PROCESSING_START'
            WHEN regexp_matches(lower(line), 'processfile') THEN 'PROCESSFILE_EVENT'
            WHEN regexp_matches(lower(line), 'filter processing completed') THEN 'FILTER_PROCESSING_COMPLETED'
            WHEN regexp_matches(lower(line), 'success') THEN 'SUCCESS_EVENT'
            WHEN regexp_matches(lower(line), 'failed|exception|error') THEN 'FAILED_OR_ERROR'
            ELSE 'OTHER_FILE_EVENT' END AS event_type,
       CASE
            WHEN regexp_matches(line, 'processing file name: [^ ]') THEN nullif(regexp_extract(line, 'processing file name: ([^ ]+)', 1), '')
            WHEN regexp_matches(lower(line), 'processfile') THEN NULL
            WHEN regexp_matches(lower(line), 'filter processing completed') THEN list_filter(regexp_extract_all(line, '\[([^\]]+)\]', 1), lambda x: NOT regexp_full_match(x, 'T-[0-9]+'))[1]
            WHEN regexp_matches(lower(line), 'success') THEN nullif(regexp_extract(line, '"file_name":"([^"]+)"', 1), '')
            WHEN regexp_matches(lower(line), 'failed|exception|error') THEN nullif(regexp_extract(line, '"file_name":"([^"]+)"', 1), '')
            ELSE NULL END AS file_name,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:processing file name|processFile|processing file|completed file|file processing completed|SUCCESS|FAILED|Exception|ERROR)')
