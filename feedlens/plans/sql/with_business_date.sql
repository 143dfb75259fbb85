-- Latest real calendar date written in each file name.
SELECT seq, file_name,
       list_max(list_filter(list_transform(
           regexp_extract_all(file_name, '20\d{2}[-_.]?\d{2}[-_.]?\d{2}'),
           lambda x: CAST(try_strptime(regexp_replace(x, '[-_.]', '', 'g'), '%Y%m%d') AS DATE)),
           lambda d: d IS NOT NULL)) AS business_date
FROM landing_files
WHERE file_name IS NOT NULL AND file_name <> ''
