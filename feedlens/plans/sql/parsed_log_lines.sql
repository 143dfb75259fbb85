-- Time, thread, run id, file name and labels of each log line.
SELECT l.log_id, l.line_no, l.line, t.ts, nullif(regexp_extract(l.line, '\[(T-\d+)\]', 1), '') AS thread,
       nullif(regexp_extract(l.line, 'application_[0-9]+_[0-9]+'), '') AS run_id, f.file_name, b.labels
FROM log_lines l
JOIN ({{log_timestamps}}) t USING (log_id, line_no)
JOIN ({{log_file_refs}}) f USING (log_id, line_no)
JOIN ({{log_labels}}) b USING (log_id, line_no)
