-- Why each row found no partner in reconciliation, with the nearest date that has its amount.
WITH alone AS (
    SELECT coalesce(left_row_id, right_row_id) AS row_id, recon_id, account, trade_date,
           coalesce(left_amount, right_amount) AS amount, CASE outcome WHEN 'LEFT_ONLY' THEN 'LEFT' ELSE 'RIGHT' END AS side
    FROM ({{reconcile_feeds}}) WHERE outcome IN ('LEFT_ONLY', 'RIGHT_ONLY')
),
judged AS (
    SELECT a.row_id, a.recon_id, a.side,
           a.account IS NULL OR a.trade_date IS NULL AS invalid,
           EXISTS (SELECT 1 FROM trade_feed o WHERE o.side IN ('LEFT', 'RIGHT') AND o.side <> a.side
                   AND o.recon_id = a.recon_id AND o.account = a.account AND o.trade_date = a.trade_date) AS surplus,
           (SELECT arg_min(o.trade_date, (abs(o.trade_date - a.trade_date), o.trade_date)) FROM trade_feed o
            WHERE o.side IN ('LEFT', 'RIGHT') AND o.side <> a.side AND o.recon_id = a.recon_id
              AND o.account = a.account AND o.amount = a.amount AND o.trade_date <> a.trade_date) AS nearest
    FROM alone a
)
SELECT row_id, recon_id, side,
       CASE WHEN invalid THEN 'INVALID_KEY' WHEN surplus THEN 'SURPLUS' WHEN nearest IS NOT NULL THEN 'OTHER_DATE'
            ELSE 'MISSING' END AS cause,
       CASE WHEN NOT invalid AND NOT surplus THEN nearest END AS other_date
FROM judged
