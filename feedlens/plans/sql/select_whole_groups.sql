-- Every pending file with its group's rank and running total, and whether a run of 30 files takes it.
WITH pending AS (
    SELECT seq, path, coalesce(recon_id, 'UNKNOWN') AS group_id
    FROM landing_files WHERE contains(path, '/pending/') AND claimed_by IS NULL
),
groups AS (SELECT group_id, min(seq) AS first_seq, count(*) AS group_files FROM pending GROUP BY group_id),
ranked AS (
    SELECT group_id, group_files, row_number() OVER w AS group_rank, sum(group_files) OVER w AS running_total
    FROM groups WINDOW w AS (ORDER BY first_seq)
)
SELECT seq, path, group_id, CAST(group_rank AS INTEGER) AS group_rank, group_files,
       CAST(running_total AS BIGINT) AS running_total, running_total <= 30 OR group_rank = 1 AS selected
FROM pending JOIN ranked USING (group_id)
