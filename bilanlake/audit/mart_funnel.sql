-- uses: editions, scored_rows, clean_ratios, clean_companies, company_mart
WITH chosen AS (
    SELECT missing_columns
    FROM scored_rows
    JOIN editions ON edition = 'latest' AND pinned_at IS NOT DISTINCT FROM extraction_timestamp
    WHERE NOT is_pending
), registered AS (
    SELECT year(date_cloture_exercice) AS closing_year
    FROM clean_ratios SEMI JOIN clean_companies USING (siren)
), stages AS (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS rows_left FROM ratios_inpi_raw
    UNION ALL SELECT 2, 'snapshot', count(*) FROM chosen
    UNION ALL SELECT 3, 'complete', count(*) FROM chosen WHERE missing_columns = []
    UNION ALL SELECT 4, 'deduplicated', count(*) FROM clean_ratios
    UNION ALL SELECT 5, 'registered', count(*) FROM registered
    UNION ALL SELECT 6, 'in_period', count(*) FROM registered WHERE closing_year BETWEEN 2000 AND 2025
    UNION ALL SELECT 7, 'mart', count(*) FROM company_mart
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_lost FROM stages
