-- uses: named_files
SELECT path, if(source <> '', 'bad_instant', 'bad_name') AS reason, size_bytes
FROM named_files
WHERE batch_ts IS NULL
