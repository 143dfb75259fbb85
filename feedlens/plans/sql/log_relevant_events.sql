-- Log lines with an event label or a file, with parsed fields and shortened raw text.
WITH parsed AS ({{parsed_log_lines}})
SELECT log_id, line_no, ts, thread, run_id, file_name, array_to_string(labels, ',') AS labels,
       substring(line, 1, 2000) AS raw
FROM parsed
WHERE len(labels) > 0 OR file_name IS NOT NULL
