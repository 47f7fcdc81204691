-- uses: statement_editions, company_editions
SELECT
    s.extraction_timestamp, s.siren, date_cloture_exercice, chiffre_d_affaires,
    c.extraction_timestamp AS register_timestamp, secteur_activite, categorie_effectif,
    etat_administratif
FROM (SELECT * FROM statement_editions WHERE edition LIKE 'at %') AS s
ASOF LEFT JOIN (SELECT * FROM company_editions WHERE edition LIKE 'at %') AS c
    ON s.siren = c.siren AND s.extraction_timestamp >= c.extraction_timestamp
