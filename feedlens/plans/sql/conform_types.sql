-- Entity dates and event times cast strictly, with the columns that failed to convert.
WITH c AS (
    SELECT batch_no, entity_id, as_of_date AS d_in, event_time AS t_in,
           CASE WHEN regexp_full_match(trim(as_of_date), '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(trim(as_of_date) AS DATE) END AS d,
           CASE WHEN regexp_full_match(trim(event_time), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
                THEN TRY_CAST(replace(regexp_replace(trim(event_time), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS t
    FROM entity_rows
)
SELECT batch_no, entity_id, d AS as_of_date, t AS event_time,
       list_filter([CASE WHEN d_in IS NOT NULL AND d IS NULL THEN 'as_of_date' END,
                    CASE WHEN t_in IS NOT NULL AND t IS NULL THEN 'event_time' END],
                   lambda x: x IS NOT NULL) AS failed_columns
FROM c
