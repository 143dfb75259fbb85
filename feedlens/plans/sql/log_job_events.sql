-- Spark job and stage lines of the logs.
WITH parsed AS ({{parsed_log_lines}})
SELECT log_id, line_no, ts, thread, file_name, array_to_string(labels, ',') AS labels,
       substring(line, 1, 2000) AS raw
FROM parsed
WHERE list_contains(labels, 'SPARK_JOB_EVENT')
