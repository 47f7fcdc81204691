-- uses: company_years
SELECT
    secteur_activite,
    closing_year,
    count(*) AS company_count,
    sum(chiffre_d_affaires)::BIGINT AS total_revenue,
    sum(share * share) AS hhi,
    sum(share) FILTER (place <= 4) AS top4_share,
    (count(*) + 1 - 2 * sum(place * share)) / count(*) AS gini
FROM (
    SELECT
        *,
        chiffre_d_affaires / nullif(sum(chiffre_d_affaires) OVER sector_year, 0) AS share,
        row_number() OVER (sector_year ORDER BY chiffre_d_affaires DESC) AS place
    FROM company_years
    WINDOW sector_year AS (PARTITION BY secteur_activite, closing_year)
)
GROUP BY ALL
