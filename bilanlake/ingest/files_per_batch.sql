-- uses: named_files
SELECT
    batch_id,
    rank() OVER (ORDER BY batch_id DESC) AS recency,
    count(*) AS file_count,
    count(DISTINCT source) AS source_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    list(path ORDER BY path) AS paths
FROM named_files
WHERE batch_ts IS NOT NULL
GROUP BY batch_id
