-- One event row per label of each log line naming a file.
WITH parsed AS ({{parsed_log_lines}})
SELECT log_id, line_no, file_name, event_type, ts, thread
FROM (
    SELECT log_id, line_no, file_name, unnest(CASE WHEN len(labels) = 0 THEN ['FILE_RELATED_UNKNOWN'] ELSE labels END) AS event_type, ts, thread
    FROM parsed WHERE file_name IS NOT NULL
)
