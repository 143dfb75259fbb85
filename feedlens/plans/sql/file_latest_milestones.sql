-- Per started file of each log: last start and its thread, last filter, write, archive and
-- audit-success times (first blank-separated field as written), lines attached by containment.
WITH l AS (
    SELECT log_id, line_no, line, lower(line) AS low,
           nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS ts,
           nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread
    FROM log_lines
),
fs AS (
    SELECT log_id, nullif(regexp_extract(line, 'processing file name: ([^ ]+)', 1), '') AS file_name,
           min(line_no) AS first_start_line, arg_max_null(ts, line_no) AS start_time,
           arg_max_null(thread, line_no) AS start_thread
    FROM l WHERE nullif(regexp_extract(line, 'processing file name: ([^ ]+)', 1), '') IS NOT NULL
    GROUP BY 1, 2
),
filt AS (
    SELECT log_id, list_filter(regexp_extract_all(line, '\[([^\]]+)\]', 1), lambda x: NOT regexp_full_match(x, 'T-[0-9]+'))[1] AS file_name,
           arg_max_null(ts, line_no) AS filter_completed_time
    FROM l WHERE contains(low, 'filter processing completed') GROUP BY 1, 2
),
kafka AS (
    SELECT log_id, nullif(regexp_extract(line, '"file_name":"([^"]+)"', 1), '') AS file_name,
           arg_max_null(ts, line_no) AS kafka_success_time
    FROM l WHERE contains(low, 'kafka message') AND contains(low, 'success') GROUP BY 1, 2
),
c AS (
    SELECT fs.log_id, fs.file_name,
           arg_max_null(l.ts, l.line_no) FILTER (WHERE regexp_matches(l.low, 'parquet|write|save')) AS parquet_write_time,
           arg_max_null(l.ts, l.line_no) FILTER (WHERE contains(l.low, 'moving file')) AS archive_time
    FROM fs JOIN l ON l.log_id = fs.log_id AND contains(l.line, fs.file_name) AND l.line_no >= fs.first_start_line
    WHERE regexp_matches(l.low, 'moving file|parquet|write|save')
    GROUP BY 1, 2
)
SELECT fs.log_id, fs.file_name, fs.start_time, fs.start_thread, filt.filter_completed_time,
       c.parquet_write_time, c.archive_time, kafka.kafka_success_time
FROM fs
LEFT JOIN filt ON filt.log_id = fs.log_id AND filt.file_name = fs.file_name
LEFT JOIN kafka ON kafka.log_id = fs.log_id AND kafka.file_name = fs.file_name
LEFT JOIN c ON c.log_id = fs.log_id AND c.file_name = fs.file_name
