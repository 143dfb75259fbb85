-- The first 60 unclaimed pending files by seq (all of them in normal times).
WITH p AS (
    SELECT * FROM landing_files WHERE contains(path, '/pending/') AND claimed_by IS NULL
)
SELECT seq, path, file_name, (SELECT count(*) FROM p) > 60 AS peak_mode
FROM p ORDER BY seq LIMIT 60
