-- uses: scored_rows
SELECT
    siren, date_cloture_exercice, extraction_timestamp, nb_alertes_dures, score_risque_simple,
    classe_risque_globale, signal_risque
FROM scored_rows
WHERE NOT is_pending
