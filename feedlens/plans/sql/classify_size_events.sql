-- Keyword report classify_size_events: prefilter, first matching rule, extracted fields.
SELECT log_id,
       line_no,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS timestamp,
       nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread,
       CASE
            WHEN regexp_matches(lower(line), 'file size|filesize|bytes|length|len=') THEN 'FILE_SIZE_OR_BYTES'
            WHEN regexp_matches(lower(line), 'record_count|record count|records') THEN 'RECORD_COUNT'
            WHEN regexp_matches(lower(line), 'input size') THEN 'INPUT_SIZE'
            WHEN regexp_matches(lower(line), 'output size') THEN 'OUTPUT_SIZE'
            ELSE 'SIZE_RECORD_OTHER' END AS event_type,
       coalesce(nullif(regexp_extract(line, '[A-Za-z0-9._-]+\.dat\.gz'), ''), nullif(regexp_extract(line, '[A-Za-z0-9._-]+\.csv'), ''), nullif(regexp_extract(line, '[A-Za-z0-9._-]+\.txt'), '')) AS file_or_metric_hint,
       replace(line, '|', ' ') AS raw_log
FROM log_lines
WHERE regexp_matches(line, '(?i)(?:file size|filesize|size=|bytes|length|content length|len=|record_count|record count|records|number of records|input size|output size)')
