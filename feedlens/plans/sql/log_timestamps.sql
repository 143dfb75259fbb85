-- First timestamp of each log line, as written and parsed (default year 2026).
WITH t AS (
    SELECT log_id, line_no,
           nullif(regexp_extract(line, '(\d{4}-)?\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?'), '') AS ts_raw
    FROM log_lines
)
SELECT log_id, line_no, ts_raw,
       TRY_CAST(CASE WHEN regexp_matches(ts_raw, '^\d{4}-') THEN ts_raw ELSE '2026-' || ts_raw END
                AS TIMESTAMP) AS ts
FROM t
