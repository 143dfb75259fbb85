-- Route a file only when its name minus the last extension equals a table name.
WITH s AS (
    SELECT seq, file_name,
           CASE WHEN contains(file_name, '.') THEN regexp_replace(file_name, '\.[^.]*$', '')
                ELSE file_name END AS stem
    FROM landing_files
    WHERE file_name IS NOT NULL AND file_name <> ''
)
SELECT seq, file_name,
       CASE WHEN stem IN ('edm_entity', 'edm_entity_addr', 'edm_entity_rel', 'cash_position', 'trade_event')
            THEN stem END AS table_name,
       CASE WHEN stem IN ('edm_entity', 'edm_entity_addr', 'edm_entity_rel', 'cash_position', 'trade_event')
            THEN NULL ELSE 'no table' END AS skip_reason
FROM s
