WITH ranked AS (
  SELECT entity_id, batch_no, entity_name, entity_code, row_number() OVER (
    PARTITION BY entity_id, batch_no
    ORDER BY event_time DESC NULLS LAST, entity_name DESC NULLS LAST, entity_code DESC NULLS LAST) AS place
  FROM entity_rows WHERE entity_id IS NOT NULL),
states AS (
  SELECT *, lag(batch_no) OVER w IS NOT NULL AND entity_name IS NOT DISTINCT FROM lag(entity_name) OVER w
            AND entity_code IS NOT DISTINCT FROM lag(entity_code) OVER w AS same
  FROM ranked WHERE place = 1 WINDOW w AS (PARTITION BY entity_id ORDER BY batch_no)),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY entity_id ORDER BY batch_no) AS INTEGER) AS version_no
  FROM states)
SELECT entity_id, version_no, entity_name, entity_code, min(batch_no) AS from_batch,
       lead(min(batch_no)) OVER (PARTITION BY entity_id ORDER BY version_no) AS to_batch, count(*) AS batches
FROM numbered GROUP BY entity_id, version_no, entity_name, entity_code
