-- uses: company_years
SELECT *, company_count / sum(company_count) OVER (PARTITION BY from_year, from_class) AS share
FROM (
    SELECT
        a.closing_year AS from_year,
        a.classe_risque_globale AS from_class,
        coalesce(b.classe_risque_globale, 'ABSENT') AS to_class,
        count(*) AS company_count
    FROM company_years AS a
    LEFT JOIN company_years AS b ON b.siren = a.siren AND b.closing_year = a.closing_year + 1
    WHERE a.closing_year < a.final_year
    GROUP BY ALL
)
