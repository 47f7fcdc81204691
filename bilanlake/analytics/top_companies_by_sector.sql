-- uses: company_years
SELECT
    secteur_activite,
    closing_year,
    (rank() OVER (sector_year ORDER BY chiffre_d_affaires DESC, siren))::INT AS revenue_rank,
    siren,
    chiffre_d_affaires,
    chiffre_d_affaires / nullif(sum(chiffre_d_affaires) OVER sector_year, 0) AS revenue_share,
    taux_croissance_ca,
    signal_risque
FROM company_years
WINDOW sector_year AS (PARTITION BY secteur_activite, closing_year)
QUALIFY revenue_rank <= 10
