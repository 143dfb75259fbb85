-- Latest lifecycle record per recon and business date, with the count of all its records.
WITH m AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS payload FROM lifecycle_messages
),
j AS (
    SELECT *, CASE WHEN coalesce(json_valid(payload), false) AND json_type(CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE 'null' END) = 'OBJECT' THEN payload ELSE '{}' END AS js,
           coalesce(json_valid(payload), false) AND json_type(CASE WHEN coalesce(json_valid(payload), false) THEN payload ELSE 'null' END) = 'OBJECT' AS is_obj FROM m
),
p AS (
    SELECT CASE WHEN is_obj THEN json_extract_string(js, '$.recon_id') END AS recon_id,
           CASE WHEN is_obj THEN json_extract_string(js, '$.cob_date') END AS cob_date,
           CASE WHEN is_obj THEN json_extract_string(js, '$.run_date') END AS run_date,
           CASE WHEN is_obj THEN CAST(epoch_ms(TRY_CAST(json_extract_string(js, '$.processed_at') AS BIGINT)) AS TIMESTAMP) END AS processed_at,
           topic, "partition", "offset", "timestamp" AS ts
    FROM j
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY recon_id, cob_date
                                 ORDER BY processed_at DESC NULLS LAST, ts DESC NULLS LAST,
                                          topic DESC NULLS LAST, "partition" DESC NULLS LAST,
                                          "offset" DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY recon_id, cob_date) AS record_count
    FROM p WHERE recon_id IS NOT NULL AND cob_date IS NOT NULL
)
SELECT recon_id, cob_date, run_date, processed_at, topic, "partition", "offset", record_count
FROM r WHERE rn = 1
