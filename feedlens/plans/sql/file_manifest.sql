-- Files of the landing zone s3a://lz-demo-bucket/landing/, without folder entries or work folders.
SELECT seq, path, file_name, size, modified_at
FROM landing_files
WHERE starts_with(path, 's3a://lz-demo-bucket/landing/')
  AND NOT ends_with(path, '/')
  AND NOT regexp_matches(regexp_replace(substring(path, 30), '[^/]*$', ''), '(^|/)_')
