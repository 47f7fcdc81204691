SELECT
    name AS source,
    CASE
        WHEN format IS NOT NULL THEN lower(format)
        WHEN url ILIKE '%csv%' AND url NOT ILIKE '%parquet%' THEN 'csv'
        ELSE 'parquet'
    END AS file_format,
    'raw_data/2026-10/' || name || '__2026-10-01_02-00-00.' || file_format AS path,
    delivered IS NOT NULL AND file_format IN ('parquet', 'csv', 'json') AS succeeded,
    if(succeeded, delivered, NULL) AS row_count
FROM data_sources
LEFT JOIN (
    SELECT 'ratios_inpi' AS name, count(*) AS delivered FROM ratios_inpi
    UNION ALL
    SELECT 'stock_entreprises', count(*) FROM stock_entreprises
) USING (name)
WHERE active IS NOT false
