-- Files in the pending area on whose path no other run holds a claim of the last hour.
SELECT seq, path, file_name, recon_id, claimed_by, claimed_at
FROM landing_files
WHERE contains(path, '/pending/') AND path NOT IN (
    SELECT path FROM landing_files
    WHERE claimed_by <> 'application_1767225600000_0000002'
      AND (claimed_at IS NULL OR claimed_at >= TIMESTAMP '2026-03-01' - INTERVAL 60 MINUTE))
