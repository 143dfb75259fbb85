-- Per recon: side counts, invalid keys, duplicated keys and missing amounts.
WITH d AS (
    SELECT recon_id, side, account, trade_date, count(*) AS n FROM trade_feed
    WHERE account IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL
),
dk AS (
    SELECT recon_id, count(CASE WHEN side = 'LEFT' AND n > 1 THEN 1 END) AS left_duplicate_keys,
           count(CASE WHEN side = 'RIGHT' AND n > 1 THEN 1 END) AS right_duplicate_keys
    FROM d GROUP BY recon_id
),
b AS (
    SELECT recon_id,
           count(CASE WHEN side = 'LEFT' THEN 1 END) AS left_rows,
           count(CASE WHEN side = 'RIGHT' THEN 1 END) AS right_rows,
           count(CASE WHEN side = 'LEFT' AND (account IS NULL OR trade_date IS NULL) THEN 1 END) AS left_invalid_keys,
           count(CASE WHEN side = 'RIGHT' AND (account IS NULL OR trade_date IS NULL) THEN 1 END) AS right_invalid_keys,
           count(CASE WHEN side = 'LEFT' AND amount IS NULL THEN 1 END) AS left_null_amounts,
           count(CASE WHEN side = 'RIGHT' AND amount IS NULL THEN 1 END) AS right_null_amounts
    FROM trade_feed GROUP BY recon_id
)
SELECT b.recon_id, left_rows, right_rows, left_rows - right_rows AS row_count_gap,
       left_invalid_keys, right_invalid_keys,
       coalesce(left_duplicate_keys, 0) AS left_duplicate_keys,
       coalesce(right_duplicate_keys, 0) AS right_duplicate_keys,
       left_null_amounts, right_null_amounts
FROM b LEFT JOIN dk USING (recon_id)
