-- Where the busiest recon was seen in the week of 2026-03-25: merger rows, engine runs, schedule rows.
WITH recon AS (
    SELECT CAST(recon_id AS VARCHAR) AS recon FROM audit_log WHERE recon_id IS NOT NULL
    GROUP BY recon_id ORDER BY count(*) DESC, recon_id LIMIT 1
)
SELECT 'DATAMERGE' AS source_table, (SELECT recon FROM recon) AS reconid, CAST(NULL AS VARCHAR) AS env,
       min(created_time) AS min_seen_ts, max(created_time) AS max_seen_ts, count(*) AS record_count
FROM audit_log
WHERE CAST(recon_id AS VARCHAR) = (SELECT recon FROM recon) AND comp_nm = 'DataMerger'
  AND created_time >= TIMESTAMP '2026-03-23 00:00:00' AND created_time < TIMESTAMP '2026-03-30 00:00:00'
HAVING count(*) > 0
UNION ALL
SELECT 'ENGINE_RUNS', (SELECT recon FROM recon), CAST(NULL AS VARCHAR),
       min(starttime), max(coalesce(endtime, starttime)), count(*)
FROM engine_runs
WHERE CAST(reconciliation_id AS VARCHAR) = (SELECT recon FROM recon)
  AND starttime >= TIMESTAMP '2026-03-23 00:00:00' AND starttime < TIMESTAMP '2026-03-30 00:00:00'
HAVING count(*) > 0
UNION ALL
SELECT 'SCHEDULE', reconid, env, min(created_ts), max(coalesce(modified_ts, created_ts)), count(*)
FROM recon_schedule
WHERE reconid = (SELECT recon FROM recon)
GROUP BY reconid, env
