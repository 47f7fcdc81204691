-- The rows and companies that each source's history holds of each batch.
SELECT
    source,
    extraction_timestamp,
    strftime(make_timestamp(epoch_us(extraction_timestamp)), '%Y-%m-%d_%H-%M-%S') AS batch_id,
    count(*) AS row_count,
    count(DISTINCT siren) AS company_count
FROM (
    SELECT 'ratios_inpi' AS source, siren, extraction_timestamp FROM ratios_inpi_raw
    UNION ALL
    SELECT 'stock_entreprises', siren, extraction_timestamp FROM stock_entreprises_raw
)
WHERE extraction_timestamp IS NOT NULL
GROUP BY ALL
