-- Table named by the leading word of the file name after dropping a trailing date.
WITH s AS (
    SELECT seq, file_name,
           CASE WHEN regexp_matches(file_name, '_(\d{4}-\d{2}-\d{2}|\d{8})(\.|$)')
                THEN regexp_replace(file_name, '_(\d{4}-\d{2}-\d{2}|\d{8})(\.|$)', '\2')
                ELSE file_name END AS stripped
    FROM landing_files
    WHERE file_name IS NOT NULL AND file_name <> ''
),
c AS (
    SELECT seq, file_name,
           CASE WHEN regexp_matches(stripped, '^[A-Za-z0-9_]+.*\.')
                THEN regexp_extract(stripped, '^([A-Za-z0-9_]+)', 1) END AS candidate
    FROM s
)
SELECT seq, file_name,
       CASE WHEN candidate IN ('edm_entity', 'edm_entity_addr', 'edm_entity_rel', 'cash_position', 'trade_event')
            THEN candidate END AS table_name
FROM c
