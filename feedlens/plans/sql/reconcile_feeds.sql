-- One-to-one LEFT/RIGHT matching on (recon_id, account, trade_date) by position, tolerance 0.05.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY recon_id, account, trade_date, side
                                 ORDER BY amount ASC NULLS LAST, row_id) AS pos
    FROM trade_feed WHERE account IS NOT NULL AND trade_date IS NOT NULL
),
l AS (SELECT * FROM v WHERE side = 'LEFT'),
r AS (SELECT * FROM v WHERE side = 'RIGHT'),
p AS (
    SELECT l.row_id AS left_row_id, r.row_id AS right_row_id,
           coalesce(l.recon_id, r.recon_id) AS recon_id, coalesce(l.account, r.account) AS account,
           coalesce(l.trade_date, r.trade_date) AS trade_date,
           l.amount AS left_amount, r.amount AS right_amount
    FROM l FULL JOIN r ON l.recon_id = r.recon_id AND l.account = r.account
                      AND l.trade_date = r.trade_date AND l.pos = r.pos
)
SELECT left_row_id, right_row_id, recon_id, account, trade_date, left_amount, right_amount,
       CASE WHEN right_row_id IS NULL THEN 'LEFT_ONLY' WHEN left_row_id IS NULL THEN 'RIGHT_ONLY'
            WHEN abs(left_amount - right_amount) <= 0.05 THEN 'MATCH' ELSE 'TOLERANCE_BREAK' END AS outcome
FROM p
UNION ALL
SELECT CASE WHEN side = 'LEFT' THEN row_id END, CASE WHEN side = 'RIGHT' THEN row_id END,
       recon_id, account, trade_date,
       CASE WHEN side = 'LEFT' THEN amount END, CASE WHEN side = 'RIGHT' THEN amount END,
       CASE WHEN side = 'LEFT' THEN 'LEFT_ONLY' ELSE 'RIGHT_ONLY' END
FROM trade_feed WHERE account IS NULL OR trade_date IS NULL
