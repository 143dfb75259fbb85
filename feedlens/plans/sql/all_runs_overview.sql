-- Loads, recons, files, failures, span and longest pause of every run.
WITH loads AS (
    SELECT *, coalesce(run_id, nullif(regexp_extract(message, 'application_[0-9]+_[0-9]+'), '')) AS run,
           coalesce(upper(status) = 'FAILED', false) AS failed, date_trunc('second', created_time) AS cut
    FROM audit_log WHERE comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
),
paused AS (SELECT *, date_diff('second', lag(cut) OVER (PARTITION BY run ORDER BY created_time), cut) AS gap FROM loads)
SELECT run AS run_id, count(*) AS load_rows, count(DISTINCT recon_id) AS recon_count,
       count(DISTINCT file_name) AS file_count, CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count,
       min(created_time) AS first_time, max(created_time) AS last_time, count(*) FILTER (failed) AS failed_rows,
       count(DISTINCT (coalesce(recon_id, -9), coalesce(cob_date, '~'))) AS recon_days,
       count(DISTINCT CASE WHEN failed THEN (coalesce(recon_id, -9), coalesce(cob_date, '~')) END) AS failed_recon_days,
       floor(date_diff('second', min(cut), max(cut)) * 100 / 60.0 + 0.5) / 100 AS span_minutes,
       floor(max(gap) * 100 / 60.0 + 0.5) / 100 AS largest_gap_minutes
FROM paused GROUP BY run
