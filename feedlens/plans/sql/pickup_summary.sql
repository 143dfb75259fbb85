-- One-row summary of the pickup decision with a cap of 30.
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
),
sel AS (SELECT * FROM r WHERE running <= 30 OR group_rank = 1)
SELECT (SELECT count(*) FROM p) > 30 AS peak_mode,
       (SELECT count(*) FROM p) AS pending_count,
       CAST(coalesce((SELECT sum(group_size) FROM sel), 0) AS BIGINT) AS selected_count,
       (SELECT count(*) FROM p) - CAST(coalesce((SELECT sum(group_size) FROM sel), 0) AS BIGINT) AS remaining_count,
       coalesce((SELECT list_sort(list(group_id)) FROM sel), CAST([] AS VARCHAR[])) AS selected_group_ids,
       (SELECT count(*) FROM sel) AS selected_group_count,
       coalesce((SELECT group_size > 30 FROM sel WHERE group_rank = 1), false) AS oversized_first_group
