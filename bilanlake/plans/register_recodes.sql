-- uses: labelled_rows
SELECT
    siren, extraction_timestamp, categorie_effectif, categorie_entreprise, ess_recodee,
    etat_administratif
FROM labelled_rows
WHERE NOT is_pending
