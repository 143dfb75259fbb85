WITH loads AS (
  SELECT *, upper(status) AS outcome FROM audit_log
  WHERE comp_nm IN ('DataPreProcessor', 'CorePreProcessor') AND file_name IS NOT NULL),
failed AS (
  SELECT file_name, min(recon_id) FILTER (outcome = 'FAILED') AS recon_id, count(*) AS load_rows,
         count(*) FILTER (outcome = 'FAILED') AS failed_rows,
         max(created_time) FILTER (outcome = 'FAILED') AS last_failed_time
  FROM loads GROUP BY file_name HAVING count(*) FILTER (outcome = 'FAILED') > 0)
SELECT f.*, r.recovered_time, CASE WHEN r.recovered_time IS NULL THEN 'OPEN' ELSE 'RECOVERED' END AS outcome
FROM failed f LEFT JOIN (
  SELECT l.file_name, min(l.created_time) AS recovered_time FROM loads l JOIN failed USING (file_name)
  WHERE l.outcome = 'SUCCESS' AND l.created_time > last_failed_time GROUP BY l.file_name) r USING (file_name)
