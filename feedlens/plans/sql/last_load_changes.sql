-- Entities that the newest batch added or changed, compared with their latest row of the batches before.
WITH ranked AS (
    SELECT *, batch_no IS NOT DISTINCT FROM (SELECT max(batch_no) FROM entity_rows WHERE entity_id IS NOT NULL) AS newest
    FROM entity_rows WHERE entity_id IS NOT NULL
),
latest AS (
    SELECT * FROM ranked
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, newest
        ORDER BY batch_no DESC NULLS LAST, event_time DESC NULLS LAST, entity_name DESC NULLS LAST,
                 entity_code DESC NULLS LAST, as_of_date DESC NULLS LAST, source_file DESC NULLS LAST) = 1
),
pairs AS (
    SELECT n AS a, o AS b
    FROM (SELECT * FROM latest WHERE newest) n LEFT JOIN (SELECT * FROM latest WHERE NOT newest) o USING (entity_id)
    WHERE o.entity_id IS NULL OR n.entity_name IS DISTINCT FROM o.entity_name
       OR n.entity_code IS DISTINCT FROM o.entity_code OR n.as_of_date IS DISTINCT FROM o.as_of_date
       OR n.event_time IS DISTINCT FROM o.event_time
)
SELECT a.entity_id, a.entity_name, a.entity_code, a.as_of_date, a.event_time,
       CASE WHEN b.entity_id IS NULL THEN 'insert' ELSE 'update_postimage' END AS _change_type
FROM pairs
UNION ALL
SELECT b.entity_id, b.entity_name, b.entity_code, b.as_of_date, b.event_time, 'update_preimage'
FROM pairs WHERE b.entity_id IS NOT NULL
