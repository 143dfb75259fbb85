-- File-start lines per thread token (second field between runs of white space) in each log.
SELECT log_id,
       coalesce(string_split_regex(regexp_replace(line, '^[ \t\n\v\f\r]+', ''), '[ \t\n\v\f\r]+')[2], '') AS thread,
       count(*) AS processing_log_count
FROM log_lines
WHERE regexp_matches(line, '(?i)processing file name')
GROUP BY 1, 2
