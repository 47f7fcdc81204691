-- uses: editions, statement_editions, company_editions, mart_editions
SELECT edition AS source, view_name, pinned_at, row_count
FROM (
    SELECT
        edition,
        pinned_at,
        (SELECT count(*) FROM statement_editions AS v WHERE v.edition = e.edition) AS ratios,
        (SELECT count(*) FROM company_editions AS v WHERE v.edition = e.edition) AS companies,
        (SELECT count(*) FROM mart_editions AS v WHERE v.edition = e.edition) AS mart
    FROM editions AS e
    WHERE edition IN ('ratios_inpi', 'stock_entreprises')
) UNPIVOT (row_count FOR view_name IN (ratios, companies, mart))
