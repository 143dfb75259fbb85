WITH due AS (
  SELECT DISTINCT trim(reconid, ' ') AS recon_id, day + CAST(triggertime || ':00' AS TIME) AS due_time
  FROM recon_schedule, (SELECT CAST(unnest(generate_series(DATE '2026-01-05', DATE '2026-03-28', INTERVAL 1 DAY)) AS DATE) AS day)
  WHERE frequency = 'DAILY' AND env IN ('PROD', 'ALL') AND dpp_data_load_ind = 'Y' AND upper(status) = 'ENABLED'
    AND regexp_full_match(triggertime, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND (daysofweek = 'ALL' OR (daysofweek = 'MON-FRI' AND isodow(day) < 6)
         OR (regexp_full_match(daysofweek, '(MON|TUE|WED|THU|FRI|SAT|SUN)(,(MON|TUE|WED|THU|FRI|SAT|SUN))*')
             AND list_contains(string_split(daysofweek, ','), upper(strftime(day, '%a'))))))
SELECT d.recon_id, d.due_time, count(a.audit_seq) AS load_rows, min(a.created_time) AS first_load_time,
       CASE WHEN count(a.audit_seq) > 0 THEN 'LOADED' ELSE 'MISSED' END AS verdict
FROM due d LEFT JOIN audit_log a ON CAST(a.recon_id AS VARCHAR) = d.recon_id
  AND a.comp_nm IN ('DataPreProcessor', 'CorePreProcessor')
  AND a.created_time >= d.due_time AND a.created_time < d.due_time + INTERVAL 12 HOUR
GROUP BY d.recon_id, d.due_time
