-- Claims held since before 2026-03-28 23:00:00 (as of 2026-03-29 minus 60 minutes).
SELECT seq, path, claimed_by, claimed_at
FROM landing_files
WHERE claimed_by IS NOT NULL AND claimed_at < TIMESTAMP '2026-03-28 23:00:00'
