-- Per recon: side counts, candidate pairs on (account, trade_date) and pairs within 0.05.
WITH s AS (
    SELECT recon_id, count(CASE WHEN side = 'LEFT' THEN 1 END) AS left_rows,
           count(CASE WHEN side = 'RIGHT' THEN 1 END) AS right_rows
    FROM trade_feed GROUP BY recon_id
),
l AS (SELECT * FROM trade_feed WHERE side = 'LEFT' AND account IS NOT NULL AND trade_date IS NOT NULL),
r AS (SELECT * FROM trade_feed WHERE side = 'RIGHT' AND account IS NOT NULL AND trade_date IS NOT NULL),
p AS (
    SELECT l.recon_id, count(*) AS candidate_pairs,
           count(CASE WHEN abs(l.amount - r.amount) <= 0.05 THEN 1 END) AS tolerance_pairs
    FROM l JOIN r ON l.recon_id = r.recon_id AND l.account = r.account AND l.trade_date = r.trade_date
    GROUP BY l.recon_id
)
SELECT s.recon_id, s.left_rows, s.right_rows, 'account,trade_date' AS key_columns,
       'amount' AS excluded_columns, coalesce(p.candidate_pairs, 0) AS candidate_pairs,
       coalesce(p.tolerance_pairs, 0) AS tolerance_pairs
FROM s LEFT JOIN p USING (recon_id)
