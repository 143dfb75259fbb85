-- Per recon and business date across all runs: loads, failures, merges and lifecycle records.
WITH a AS (
    SELECT trim(CAST(recon_id AS VARCHAR)) AS recon_key, replace(trim(cob_date), '-', '') AS cob_key,
           count(CASE WHEN comp_nm IN ('DataPreProcessor', 'CorePreProcessor') THEN 1 END) AS pp_rows,
           count(CASE WHEN comp_nm IN ('DataPreProcessor', 'CorePreProcessor') AND upper(status) = 'FAILED' THEN 1 END) AS pp_failed_rows,
           count(DISTINCT CASE WHEN comp_nm IN ('DataPreProcessor', 'CorePreProcessor') THEN run_id END) AS pp_runs,
           count(CASE WHEN comp_nm = 'DataMerger' AND upper(status) IN ('SUCCESS', 'FINISHED', 'COMPLETED') THEN 1 END) AS merger_success_rows
    FROM audit_log
    WHERE recon_id IS NOT NULL AND cob_date IS NOT NULL
    GROUP BY 1, 2
),
m AS (
    SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS payload FROM lifecycle_messages
),
j AS (
    SELECT payload, CASE WHEN coalesce(json_valid(payload), false) AND json_type(CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE 'null' END) = 'OBJECT' THEN payload ELSE '{}' END AS js,
           coalesce(json_valid(payload), false) AND json_type(CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE 'null' END) = 'OBJECT' AS is_obj FROM m
),
p AS (
    SELECT trim(json_extract_string(js, '$.recon_id')) AS recon_key,
           replace(trim(json_extract_string(js, '$.cob_date')), '-', '') AS cob_key,
           CAST(epoch_ms(TRY_CAST(json_extract_string(js, '$.processed_at') AS BIGINT)) AS TIMESTAMP) AS processed_at
    FROM j WHERE is_obj
),
l AS (
    SELECT recon_key, cob_key, count(*) AS lifecycle_records, max(processed_at) AS last_processed_at
    FROM p WHERE recon_key IS NOT NULL AND cob_key IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(a.recon_key, l.recon_key) AS recon_key, coalesce(a.cob_key, l.cob_key) AS cob_key,
       coalesce(pp_rows, 0) AS pp_rows, coalesce(pp_failed_rows, 0) AS pp_failed_rows,
       coalesce(pp_runs, 0) AS pp_runs, coalesce(merger_success_rows, 0) AS merger_success_rows,
       coalesce(lifecycle_records, 0) AS lifecycle_records, last_processed_at
FROM a FULL JOIN l ON a.recon_key = l.recon_key AND a.cob_key = l.cob_key
