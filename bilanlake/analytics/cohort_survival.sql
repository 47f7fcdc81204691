-- uses: dated_mart
WITH companies AS (
    SELECT
        min(closing_year) AS cohort_year,
        arg_min(classe_risque_globale, date_cloture_exercice) AS first_class,
        list(closing_year) AS years,
        final_year
    FROM dated_mart
    GROUP BY siren, final_year
)
SELECT
    cohort_year,
    first_class,
    age::INT AS age,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(years, cohort_year + age)) AS filing_count,
    count(*) FILTER (list_max(years) >= cohort_year + age) AS surviving_count,
    surviving_count / cohort_size AS survival_share
FROM (SELECT *, unnest(generate_series(0, final_year - cohort_year)) AS age FROM companies)
GROUP BY cohort_year, first_class, age
