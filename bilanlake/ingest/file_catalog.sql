-- uses: named_files
SELECT path, source, folder_year, folder_month, batch_date, batch_time, batch_id, batch_ts
FROM named_files
WHERE batch_ts IS NOT NULL
