-- Totals of both sides per account and trade date, for recons with a feed configured for aggregation.
WITH recons AS (
    SELECT DISTINCT reconid AS recon_id FROM feed_config
    WHERE side IN ('LEFT', 'RIGHT') AND feed_id IN (
        SELECT feed_id FROM feed_rules
        WHERE rule_kind = 'FILTER' AND aggregationinfo = 'sum(amount) by account,trade_date')
),
totals AS (
    SELECT recon_id, account, trade_date,
           count(*) FILTER (side = 'LEFT') AS left_rows, count(*) FILTER (side = 'RIGHT') AS right_rows,
           CAST(coalesce(sum(amount) FILTER (side = 'LEFT'), 0) AS DECIMAL(28, 2)) AS left_total,
           CAST(coalesce(sum(amount) FILTER (side = 'RIGHT'), 0) AS DECIMAL(28, 2)) AS right_total
    FROM trade_feed JOIN recons USING (recon_id)
    WHERE side IN ('LEFT', 'RIGHT') AND account IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(left_total - right_total AS DECIMAL(28, 2)) AS difference,
       CASE WHEN right_rows = 0 THEN 'LEFT_ONLY' WHEN left_rows = 0 THEN 'RIGHT_ONLY'
            WHEN abs(left_total - right_total) <= 0.05 THEN 'MATCH' ELSE 'BREAK' END AS outcome
FROM totals
