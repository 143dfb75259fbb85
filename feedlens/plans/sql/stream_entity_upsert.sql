-- Entity table after merging every arrival batch whose ids are all present, by entity_id.
WITH bad AS (
    SELECT batch_no FROM entity_rows GROUP BY batch_no
    HAVING count(CASE WHEN entity_id IS NULL OR entity_id = '' THEN 1 END) > 0
),
ok AS (SELECT * FROM entity_rows WHERE batch_no NOT IN (SELECT batch_no FROM bad))
SELECT entity_id, entity_name, entity_code, as_of_date, event_time, source_file
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY entity_id
        ORDER BY batch_no DESC NULLS LAST, event_time DESC NULLS LAST, entity_name DESC NULLS LAST,
                 entity_code DESC NULLS LAST, as_of_date DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM ok
) WHERE rn = 1
