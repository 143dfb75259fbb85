-- Per started file of each log: twenty-five lifecycle columns (times as written, line order).
WITH l AS (
    SELECT log_id, line_no, line, lower(line) AS low,
           nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[1], '') AS ts,
           nullif(string_split_regex(regexp_replace(line, '^[ \t]+', ''), '[ \t]+')[2], '') AS thread
    FROM log_lines
),
st AS (
    SELECT log_id, line_no, ts, thread,
           nullif(regexp_replace(regexp_extract(line, 'processing file name: ([^ ]+)', 1), '["\[\],\r]', '', 'g'), '') AS file_name
    FROM l
),
f AS (
    SELECT log_id, file_name, arg_min_null(ts, line_no) AS processing_start,
           arg_min_null(thread, line_no) AS start_thread, min(line_no) AS first_start_line
    FROM st WHERE file_name IS NOT NULL GROUP BY 1, 2
),
filt AS (
    SELECT log_id,
           nullif(regexp_replace(list_filter(regexp_extract_all(line, '\[([^\]]+)\]', 1), lambda x: NOT regexp_full_match(x, 'T-[0-9]+'))[1], '["\[\],\r]', '', 'g'), '') AS file_name,
           arg_min_null(ts, line_no) AS filter_completed
    FROM l WHERE contains(low, 'filter processing completed') GROUP BY 1, 2
),
k AS (
    SELECT log_id, nullif(regexp_replace(regexp_extract(line, '"file_name":"([^"]+)"', 1), '["\[\],\r]', '', 'g'), '') AS file_name,
           arg_min_null(ts, line_no) AS kafka_first, arg_max_null(ts, line_no) AS kafka_last,
           arg_max_null(ts, line_no) FILTER (WHERE contains(low, 'success')) AS kafka_success,
           arg_max_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'failed|failure|error')) AS kafka_failed,
           count(*) AS kafka_event_count
    FROM l WHERE regexp_matches(low, 'kafka message|audit|insert')
      AND nullif(regexp_replace(regexp_extract(line, '"file_name":"([^"]+)"', 1), '["\[\],\r]', '', 'g'), '') IS NOT NULL
    GROUP BY 1, 2
),
p AS (
    SELECT f.log_id, f.file_name, l.line_no, l.ts, l.low, l.line
    FROM f JOIN l ON l.log_id = f.log_id AND contains(l.line, f.file_name) AND l.line_no >= f.first_start_line
),
c AS (
    SELECT log_id, file_name,
           arg_min_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'dmw|transformation|transform|filtercriteria|filter criteria|aggregation|generatedfeed|xml|rule')) AS transformation_first,
           arg_max_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'dmw|transformation|transform|filtercriteria|filter criteria|aggregation|generatedfeed|xml|rule')) AS transformation_last,
           count(*) FILTER (WHERE regexp_matches(low, 'dmw|transformation|transform|filtercriteria|filter criteria|aggregation|generatedfeed|xml|rule')) AS transformation_event_count,
           arg_min_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'parquet|pqt|write|save|insertintohadoopfsrelation|fileoutputcommitter|commit|part-')) AS parquet_first,
           arg_max_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'parquet|pqt|write|save|insertintohadoopfsrelation|fileoutputcommitter|commit|part-')) AS parquet_last,
           count(*) FILTER (WHERE regexp_matches(low, 'parquet|pqt|write|save|insertintohadoopfsrelation|fileoutputcommitter|commit|part-')) AS parquet_event_count,
           arg_min_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'dagscheduler|job|stage|sparkcontext|sqlexecution|executor|task')) AS spark_first,
           arg_max_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'dagscheduler|job|stage|sparkcontext|sqlexecution|executor|task')) AS spark_last,
           count(*) FILTER (WHERE regexp_matches(low, 'dagscheduler|job|stage|sparkcontext|sqlexecution|executor|task')) AS spark_event_count,
           arg_min_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'moving file|move|rename|archive|delete|_peak_mode_processing')) AS archive_first,
           arg_max_null(ts, line_no) FILTER (WHERE regexp_matches(low, 'moving file|move|rename|archive|delete|_peak_mode_processing')) AS archive_last,
           count(*) FILTER (WHERE regexp_matches(low, 'moving file|move|rename|archive|delete|_peak_mode_processing')) AS archive_event_count,
           count(*) FILTER (WHERE regexp_matches(low, 'record_count|record count|records')) AS record_event_count,
           arg_max_null(replace(line, '|', ' '), line_no) FILTER (WHERE regexp_matches(low, 'record_count|record count|records')) AS record_last_line,
           count(*) FILTER (WHERE regexp_matches(low, 'file size|filesize|bytes|length|content length|len=')) AS size_event_count,
           arg_max_null(replace(line, '|', ' '), line_no) FILTER (WHERE regexp_matches(low, 'file size|filesize|bytes|length|content length|len=')) AS size_last_line
    FROM p GROUP BY 1, 2
)
SELECT f.log_id, f.file_name, f.start_thread, f.processing_start, filt.filter_completed,
       c.transformation_first, c.transformation_last, c.parquet_first, c.parquet_last,
       c.spark_first, c.spark_last, c.archive_first, c.archive_last,
       k.kafka_first, k.kafka_last, k.kafka_success, k.kafka_failed,
       coalesce(c.transformation_event_count, 0) AS transformation_event_count,
       coalesce(c.parquet_event_count, 0) AS parquet_event_count,
       coalesce(c.spark_event_count, 0) AS spark_event_count,
       coalesce(c.archive_event_count, 0) AS archive_event_count,
       coalesce(k.kafka_event_count, 0) AS kafka_event_count,
       coalesce(c.record_event_count, 0) AS record_event_count,
       coalesce(c.size_event_count, 0) AS size_event_count,
       c.record_last_line, c.size_last_line
FROM f
LEFT JOIN filt ON filt.log_id = f.log_id AND filt.file_name = f.file_name
LEFT JOIN k ON k.log_id = f.log_id AND k.file_name = f.file_name
LEFT JOIN c ON c.log_id = f.log_id AND c.file_name = f.file_name
