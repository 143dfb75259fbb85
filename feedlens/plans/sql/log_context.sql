-- Worker thread and first application id of each log line.
SELECT log_id, line_no,
       nullif(regexp_extract(line, '\[(T-\d+)\]', 1), '') AS thread,
       nullif(regexp_extract(line, 'application_[0-9]+_[0-9]+'), '') AS run_id
FROM log_lines
