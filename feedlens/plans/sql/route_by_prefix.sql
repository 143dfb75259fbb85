-- Longest table name that starts the file name cut at its first dot.
WITH h AS (
    SELECT seq, file_name, split_part(file_name, '.', 1) AS head
    FROM landing_files
    WHERE file_name IS NOT NULL AND file_name <> ''
),
t AS (
    SELECT unnest(['edm_entity', 'edm_entity_addr', 'edm_entity_rel', 'cash_position', 'trade_event']) AS table_name
)
SELECT h.seq, h.file_name,
       (SELECT t.table_name FROM t WHERE starts_with(h.head, t.table_name)
        ORDER BY length(t.table_name) DESC LIMIT 1) AS table_name
FROM h
