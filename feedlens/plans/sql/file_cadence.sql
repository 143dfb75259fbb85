-- Each load of run application_1767225600000_0000002 with the previous load and the gap.
WITH pp AS (
    SELECT audit_seq, run_id, recon_id, recon_name, file_name, file_type, status, created_time,
           lag(created_time) OVER w AS previous_file_time,
           lag(file_name) OVER w AS previous_file_name,
           lag(recon_id) OVER w AS previous_recon_id,
           row_number() OVER w AS pos
    FROM audit_log
    WHERE run_id = 'application_1767225600000_0000002'
      AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
    WINDOW w AS (PARTITION BY run_id
                 ORDER BY created_time ASC NULLS LAST, recon_id ASC NULLS LAST,
                          file_name ASC NULLS LAST, audit_seq ASC NULLS LAST)
),
s AS (
    SELECT *, date_diff('second', date_trunc('second', previous_file_time),
                        date_trunc('second', created_time)) AS secs
    FROM pp
)
SELECT audit_seq, run_id, recon_id, recon_name, file_name, file_type, status,
       created_time AS current_file_time, previous_file_time, previous_file_name, previous_recon_id,
       CASE WHEN pos > 1 THEN CAST(sign(secs) * ((abs(secs) * 200 + 60) // 120) AS DOUBLE) / 100.0 END
           AS gap_from_previous_file_minutes
FROM s
