-- uses: scored_rows
SELECT
    siren, date_cloture_exercice, extraction_timestamp, zone_liquidite, alerte_liquidite_flag,
    zone_capacite_remboursement, alerte_remboursement_flag
FROM scored_rows
WHERE NOT is_pending
