-- The trade narrative report as pipe-separated lines with a header.
SELECT 'row_id|side|narrative' AS line
UNION ALL
SELECT coalesce(CAST(row_id AS VARCHAR), '') || '|' || coalesce(replace(side, '|', ' '), '') || '|' ||
       coalesce(replace(narrative, '|', ' '), '')
FROM trade_feed
