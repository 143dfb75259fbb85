-- Read format and delimiter of each landing file from its extension.
WITH e AS (
    SELECT seq, file_name, lower(regexp_extract(file_name, '([^.]*)$', 1)) AS ext
    FROM landing_files
    WHERE file_name IS NOT NULL AND file_name <> ''
),
f AS (
    SELECT seq, file_name, ext,
           CASE WHEN ext IN ('csv', 'json', 'parquet', 'txt') THEN ext ELSE 'csv' END AS lenient_format
    FROM e
)
SELECT seq, file_name, lenient_format,
       CASE WHEN ext IN ('csv', 'json', 'txt') THEN ext END AS strict_format,
       CASE lenient_format WHEN 'csv' THEN ',' WHEN 'txt' THEN chr(9) END AS delimiter
FROM f
