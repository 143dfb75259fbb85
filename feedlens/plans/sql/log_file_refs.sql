-- The data file that a log line names, and both paths of a move. Of six phrases, the first found with what should
-- follow it counts. In the patterns, T stands for a token, which white space, a comma or a semicolon ends.
WITH phrases(rank, is_move, phrase, follows) AS (VALUES
    (1, false, 'processing file name', '\s*:?\s*(T)'),
    (2, false, 'initializing dataframe for', '\s+(T)'),
    (3, false, 'filter processing completed', '.*?(T\.(?:dat|txt|csv|psv|gz|zip|parquet|orc|json)(?:\.gz)?)'),
    (4, false, 'file_name', '[''"]?\s*[:=]\s*[''"]([^''"]+)[''"]'),
    (5, true, 'moving file from', '\s+(\S+)\s+to\s+(\S+)'),
    (6, true, 'moving file', '\s+(\S+)\s+to\s+(\S+).*done')
),
patterns AS (
    SELECT rank, is_move, '(?i)' || phrase || replace(follows, 'T', '[^\s,;]+') AS pattern FROM phrases
),
first_found AS (
    SELECT log_id, line_no, min(rank) AS rank
    FROM log_lines, patterns WHERE regexp_matches(line, pattern) GROUP BY log_id, line_no
),
named AS (
    SELECT l.log_id, l.line_no, p.is_move, p.rank,
           regexp_extract(l.line, p.pattern, 1) AS first_part, regexp_extract(l.line, p.pattern, 2) AS second_part
    FROM log_lines l JOIN first_found USING (log_id, line_no) JOIN patterns p USING (rank)
)
SELECT l.log_id, l.line_no,
       nullif(regexp_extract(CASE WHEN rank = 3 THEN regexp_replace(first_part, '^\[', '') ELSE first_part END, '([^/\\]*)$', 1), '')
           AS file_name,
       CASE WHEN is_move THEN first_part END AS source_path,
       CASE WHEN is_move THEN second_part END AS target_path
FROM log_lines l LEFT JOIN named USING (log_id, line_no)
