-- Each data file of run application_1767225600000_0000002 traced across its load rows and its own log.
-- The log side reads the file events of log_file_events.sql, included as a subquery.
WITH a AS (
    SELECT file_name,
           count(*) AS audit_rows,
           count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS audit_success_rows,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count,
           min(created_time) AS first_audit_time,
           max(created_time) AS last_audit_time
    FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
      AND file_name IS NOT NULL
    GROUP BY file_name
),
g AS (
    SELECT file_name,
           count(*) AS log_event_rows,
           count(*) FILTER (WHERE event_type = 'FAILURE_ERROR') AS log_failure_events,
           min(ts) AS first_log_time,
           max(ts) AS last_log_time
    FROM ({{log_file_events}}) ev
    WHERE log_id = 'application_1767225600000_0000002'
    GROUP BY file_name
)
SELECT coalesce(a.file_name, g.file_name) AS file_name,
       coalesce(a.audit_rows, 0) AS audit_rows,
       coalesce(a.audit_success_rows, 0) AS audit_success_rows,
       coalesce(a.total_record_count, 0) AS total_record_count,
       a.first_audit_time, a.last_audit_time,
       coalesce(g.log_event_rows, 0) AS log_event_rows,
       coalesce(g.log_failure_events, 0) AS log_failure_events,
       g.first_log_time, g.last_log_time
FROM a FULL OUTER JOIN g ON a.file_name = g.file_name
