-- Per quarter hour, the loads and the greatest number of engine runs in progress at one instant.
WITH loads AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, created_time) AS slot_start, count(*) AS load_rows,
           count(DISTINCT file_name) AS file_count, count(DISTINCT run_id) AS loader_runs,
           CAST(sum(coalesce(record_count, 0)) AS BIGINT) AS total_record_count
    FROM audit_log WHERE comp_nm IN ('DataPreProcessor', 'CorePreProcessor') GROUP BY 1
),
valid AS (SELECT starttime AS s, endtime AS e FROM engine_runs WHERE endtime > starttime),
slots AS (SELECT slot_start FROM loads UNION SELECT time_bucket(INTERVAL 15 MINUTE, s) FROM valid),
instants AS (SELECT s AS t FROM valid UNION SELECT slot_start FROM slots),
busy AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, t) AS slot_start, (SELECT count(*) FROM valid WHERE s <= t AND e > t) AS n
    FROM instants
)
SELECT slot_start, coalesce(load_rows, 0) AS load_rows, coalesce(file_count, 0) AS file_count,
       coalesce(loader_runs, 0) AS loader_runs, coalesce(total_record_count, 0) AS total_record_count,
       max(n) AS engine_peak
FROM slots LEFT JOIN loads USING (slot_start) JOIN busy USING (slot_start)
GROUP BY ALL
