-- uses: clean_companies, dated_mart
SELECT
    secteur_activite,
    categorie_effectif,
    count(DISTINCT c.siren) AS company_count,
    count(DISTINCT m.siren) AS filer_count,
    count(DISTINCT m.siren) FILTER (closing_year >= final_year - 1) AS recent_filer_count,
    filer_count / company_count AS coverage
FROM clean_companies AS c
LEFT JOIN (SELECT siren, closing_year, final_year FROM dated_mart) AS m ON m.siren = c.siren
WHERE etat_administratif = 'ACTIF'
GROUP BY secteur_activite, categorie_effectif
