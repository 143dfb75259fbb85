-- Every delivered entity row, valid unless its id is NULL or empty.
SELECT batch_no, source_file, entity_id, entity_name, entity_code, as_of_date, event_time,
       coalesce(entity_id <> '', false) AS is_valid
FROM entity_rows
