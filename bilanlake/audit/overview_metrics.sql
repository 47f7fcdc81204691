-- uses: company_mart
SELECT
    count(*) FILTER (contains(path, 'ratios_inpi')) AS ratios_files,
    count(*) FILTER (contains(path, 'stock_entreprises') AND NOT contains(path, 'ratios_inpi'))
        AS register_files,
    ratios_files + register_files AS total_files,
    (SELECT count(*) FROM ratios_inpi_raw) AS ratios_rows,
    (SELECT count(*) FROM stock_entreprises_raw) AS register_rows,
    (SELECT count(*) FROM company_mart) AS mart_rows,
    (SELECT count(DISTINCT extraction_timestamp) FROM ratios_inpi_raw) AS snapshot_count,
    (SELECT max(extraction_timestamp) FROM ratios_inpi_raw) AS latest_snapshot
FROM landing_files
