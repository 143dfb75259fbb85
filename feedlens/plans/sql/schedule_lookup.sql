-- Schedule rows of the busiest recon, all environments.
SELECT reconid, env, status, triggertime, daysofweek, frequency, last_trigger_cob_date, okfile,
       dpp_data_load_ind, data_merge_ind, created_ts, modified_ts
FROM recon_schedule
WHERE reconid = (
    SELECT CAST(recon_id AS VARCHAR) FROM audit_log WHERE recon_id IS NOT NULL
    GROUP BY recon_id ORDER BY count(*) DESC, recon_id LIMIT 1)
