-- Per arrival batch: rows, rows with a missing entity_id, and whether the batch passes.
SELECT batch_no, count(*) AS rows,
       count(CASE WHEN entity_id IS NULL OR entity_id = '' THEN 1 END) AS missing_keys,
       count(CASE WHEN entity_id IS NULL OR entity_id = '' THEN 1 END) = 0 AS passed
FROM entity_rows GROUP BY batch_no
