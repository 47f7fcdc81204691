SELECT
    batch_id,
    split_part(batch_id, '_', 1) AS batch_date,
    replace(split_part(batch_id, '_', 2), '-', ':') AS batch_time,
    rank() OVER (ORDER BY batch_id DESC) AS recency,
    recency <= 20 AS in_picker,
    count(*) OVER () AS total_batches
FROM (SELECT DISTINCT split_part(split_part(path, '__', 2), '.', 1) AS batch_id FROM landing_files)
WHERE len(string_split(batch_id, '_')) = 2
