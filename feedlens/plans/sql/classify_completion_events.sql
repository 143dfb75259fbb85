-- Keyword report classify_completion_events: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(lower(line), 'filter processing completed') THEN 'FILTER_COMPLETED'
            WHEN regexp_matches(lower(line), 'kafka message') AND regexp_matches(lower(line), 'success') THEN 'KAFKA_SUCCESS'
            WHEN regexp_matches(lower(line), 'success') THEN 'SUCCESS'
            WHEN regexp_matches(lower(line), 'failed|exception|error') THEN 'FAILED_OR_ERROR'
            WHEN regexp_matches(lower(line), 'done|completed') THEN 'COMPLETED'
            ELSE 'OTHER_COMPLETION' END AS event_type,
       CASE
            WHEN regexp_matches(lower(line), 'filter processing completed') THEN list_filter(regexp_extract_all(line, '\[([^\]]+)\]', 1), lambda x: NOT regexp_full_match(x, 'T-[0-9]+'))[1]
            WHEN regexp_matches(lower(line), 'kafka message') AND regexp_matches(lower(line), 'success') THEN nullif(regexp_extract(line, '"file_name":"([^"]+)"', 1), '')
            WHEN regexp_matches(lower(line), 'success') THEN NULL
            WHEN regexp_matches(lower(line), 'failed|exception|error') THEN NULL
            WHEN regexp_matches(lower(line), 'done|completed') THEN NULL
            ELSE NULL END AS file_name,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:filter processing completed|SUCCESS|FAILED|completed|done|kafka message|Exception|ERROR)')
