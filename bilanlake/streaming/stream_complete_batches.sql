-- uses: named_files
SELECT
    batch_id,
    min(updated_at) FILTER (source = 'ratios_inpi') AS ratios_landed_at,
    min(updated_at) FILTER (source = 'stock_entreprises') AS register_landed_at,
    greatest(ratios_landed_at, register_landed_at) AS ready_at
FROM named_files
WHERE batch_ts IS NOT NULL AND size_bytes > 0
GROUP BY batch_id
HAVING ratios_landed_at IS NOT NULL AND register_landed_at IS NOT NULL
