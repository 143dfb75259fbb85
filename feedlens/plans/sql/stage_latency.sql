-- Per recon of run application_1767225600000_0000002: first merge success to first load.
WITH audit_rows AS (
    SELECT * FROM audit_log
    WHERE created_time >= TIMESTAMP '2026-01-01 00:00:00' AND created_time < TIMESTAMP '2026-04-01 00:00:00'
),
agg AS (
    SELECT recon_id, max(recon_name) AS recon_name,
           min(CASE WHEN comp_nm = 'DataMerger' AND upper(status) IN ('SUCCESS', 'FINISHED', 'COMPLETED')
                    THEN created_time END) AS datamerger_success_time,
           min(CASE WHEN comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
                     AND run_id = 'application_1767225600000_0000002' THEN created_time END) AS dpp_first_file_time,
           max(CASE WHEN comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
                     AND run_id = 'application_1767225600000_0000002' THEN created_time END) AS dpp_last_file_time,
           count(CASE WHEN comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
                       AND run_id = 'application_1767225600000_0000002' THEN 1 END) AS dpp_file_rows
    FROM audit_rows
    WHERE recon_id IN (
        SELECT recon_id FROM audit_rows
        WHERE run_id = 'application_1767225600000_0000002'
          AND comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
          AND recon_id IS NOT NULL)
    GROUP BY recon_id
),
s AS (
    SELECT *,
           date_diff('second', date_trunc('second', datamerger_success_time),
                     date_trunc('second', dpp_first_file_time)) AS s1,
           date_diff('second', date_trunc('second', dpp_first_file_time),
                     date_trunc('second', dpp_last_file_time)) AS s2
    FROM agg
)
SELECT CAST(recon_id AS VARCHAR) AS recon_id, recon_name, datamerger_success_time,
       dpp_first_file_time, dpp_last_file_time, dpp_file_rows,
       CAST(sign(s1) * ((abs(s1) * 200 + 60) // 120) AS DOUBLE) / 100.0 AS datamerger_to_dpp_first_file_minutes,
       CAST(sign(s2) * ((abs(s2) * 200 + 60) // 120) AS DOUBLE) / 100.0 AS dpp_span_minutes
FROM s
