-- Leading whole recon groups of the pending files that fit a cap of 30 (the first group always).
WITH p AS (
    SELECT *, coalesce(recon_id, 'UNKNOWN') AS group_id
    FROM landing_files WHERE contains(path, '/pending/') AND claimed_by IS NULL
),
g AS (
    SELECT group_id, min(seq) AS first_seq, count(*) AS group_size FROM p GROUP BY group_id
),
r AS (
    SELECT *, row_number() OVER (ORDER BY first_seq, group_id) AS group_rank,
           sum(group_size) OVER (ORDER BY first_seq, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM g
)
SELECT p.seq, p.path, p.file_name, p.group_id, CAST(r.group_rank AS INTEGER) AS group_rank,
       (SELECT count(*) FROM p) > 30 AS peak_mode
FROM p JOIN r USING (group_id)
WHERE r.running <= 30 OR r.group_rank = 1
