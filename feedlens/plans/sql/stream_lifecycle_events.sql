-- Lifecycle records with parsed business attributes, the payload and broker metadata.
WITH m AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS payload FROM lifecycle_messages
),
j AS (
    SELECT *, CASE WHEN coalesce(json_valid(payload), false) AND json_type(CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE 'null' END) = 'OBJECT' THEN payload ELSE '{}' END AS js,
           coalesce(json_valid(payload), false) AND json_type(CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE 'null' END) = 'OBJECT' AS is_obj FROM m
)
SELECT CASE WHEN is_obj THEN json_extract_string(js, '$.recon_id') END AS recon_id,
       CASE WHEN is_obj THEN json_extract_string(js, '$.cob_date') END AS cob_date,
       CASE WHEN is_obj THEN json_extract_string(js, '$.run_date') END AS run_date,
       CASE WHEN is_obj THEN CAST(epoch_ms(TRY_CAST(json_extract_string(js, '$.processed_at') AS BIGINT)) AS TIMESTAMP) END AS processed_at,
       payload, topic, "partition", "offset", "timestamp" AS kafka_timestamp
FROM j
