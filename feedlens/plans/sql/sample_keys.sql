-- First ten distinct (account, trade_date) keys per recon and side.
WITH k AS (
    SELECT DISTINCT recon_id, side, account, trade_date FROM trade_feed
    WHERE account IS NOT NULL AND trade_date IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY recon_id, side ORDER BY account, trade_date) AS key_rank FROM k
)
SELECT recon_id, side, CAST(key_rank AS INTEGER) AS key_rank,
       CAST(account AS VARCHAR) || '|' || strftime(trade_date, '%Y-%m-%d') AS composite_key
FROM r WHERE key_rank <= 10
