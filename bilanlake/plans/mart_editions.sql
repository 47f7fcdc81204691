-- All 61 columns of the mart, in each edition.
-- uses: growth_editions, company_editions
SELECT g.*, c.* EXCLUDE (edition, siren, extraction_timestamp, extraction_date)
FROM growth_editions AS g
JOIN company_editions AS c USING (edition, siren)
WHERE year(date_cloture_exercice) BETWEEN 2000 AND 2025 AND chiffre_d_affaires >= 0
