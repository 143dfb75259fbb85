-- Per recon, business date and configured feed, the loaded files that fit its patterns; and files that fit none.
WITH loads AS (
    SELECT recon_id, replace(trim(cob_date, ' '), '-', '') AS cob_key, file_name, created_time
    FROM audit_log WHERE comp_nm IN ('DataPreProcessor', 'CorePreProcessor') AND recon_id IS NOT NULL AND cob_date IS NOT NULL
),
patterns AS (
    SELECT DISTINCT reconid AS recon_id, feed_id,
           '(?s)' || replace(regexp_replace(filepattern, '([^A-Za-z0-9_*])', '\\\1', 'g'), '*', '.*') AS pattern
    FROM feed_config
),
fits AS (
    SELECT DISTINCT l.recon_id, l.file_name, feed_id
    FROM (SELECT DISTINCT recon_id, file_name FROM loads) l JOIN patterns USING (recon_id)
    WHERE regexp_full_match(file_name, pattern)
)
SELECT d.recon_id, d.cob_key, d.feed_id, count(DISTINCT l.file_name) AS files, min(l.created_time) AS first_time,
       CASE WHEN count(l.file_name) > 0 THEN 'ARRIVED' ELSE 'MISSING' END AS verdict
FROM (SELECT DISTINCT recon_id, cob_key, feed_id FROM loads JOIN patterns USING (recon_id)) d
LEFT JOIN (SELECT * FROM loads JOIN fits USING (recon_id, file_name)) l USING (recon_id, cob_key, feed_id)
GROUP BY ALL
UNION ALL
SELECT recon_id, cob_key, NULL, count(DISTINCT file_name), min(created_time), 'UNEXPECTED'
FROM loads ANTI JOIN fits USING (recon_id, file_name) WHERE file_name IS NOT NULL
GROUP BY ALL
