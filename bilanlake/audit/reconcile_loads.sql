-- uses: file_catalog, loaded_batches
SELECT
    batch_id,
    source,
    coalesce(files, 0) AS file_count,
    coalesce(row_count, 0) AS rows_loaded,
    CASE
        WHEN files IS NULL THEN 'file_missing'
        WHEN row_count IS NULL THEN 'not_loaded'
        ELSE 'loaded'
    END AS status,
    count(row_count) OVER (PARTITION BY batch_id) AS sources_loaded,
    sources_loaded = 2 AS batch_complete
FROM (SELECT batch_id, source, count(*) AS files FROM file_catalog GROUP BY ALL)
FULL JOIN loaded_batches USING (batch_id, source)
WHERE source IN ('ratios_inpi', 'stock_entreprises')
