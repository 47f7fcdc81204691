-- uses: scored_rows
SELECT
    siren, date_cloture_exercice, extraction_timestamp, zone_solvabilite, alerte_endettement_flag,
    alerte_autonomie_flag, alerte_solvabilite
FROM scored_rows
WHERE NOT is_pending
