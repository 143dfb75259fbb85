-- Per delivered file and candidate key: complete and unique within the file.
WITH c AS (
    SELECT source_file, count(*) AS n,
           count(CASE WHEN entity_id IS NULL THEN 1 END) AS n0,
           count(DISTINCT (entity_id,)) AS d0,
           count(CASE WHEN entity_id IS NULL OR event_time IS NULL THEN 1 END) AS n1,
           count(DISTINCT (entity_id, event_time)) AS d1,
           count(CASE WHEN entity_id IS NULL OR entity_code IS NULL THEN 1 END) AS n2,
           count(DISTINCT (entity_id, entity_code)) AS d2
    FROM entity_rows GROUP BY source_file
)
SELECT source_file, 'entity_id' AS candidate, n0 = 0 AND d0 = n AS is_key FROM c
UNION ALL SELECT source_file, 'entity_id,event_time', n1 = 0 AND d1 = n FROM c
UNION ALL SELECT source_file, 'entity_id,entity_code', n2 = 0 AND d2 = n FROM c
