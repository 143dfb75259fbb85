-- Latest delivered row per entity_id (NULL ids form one group).
SELECT batch_no, source_file, entity_id, entity_name, entity_code, as_of_date, event_time
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY entity_id
        ORDER BY batch_no DESC NULLS LAST, event_time DESC NULLS LAST, entity_name DESC NULLS LAST,
                 entity_code DESC NULLS LAST, as_of_date DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM entity_rows
) WHERE rn = 1
