-- uses: scored_rows
SELECT
    siren, date_cloture_exercice, extraction_timestamp, marge_brute_sur_ca, resultat_net_sur_ca,
    classe_marge_ebe, classe_caf_sur_ca, alerte_resultat_net_negatif
FROM scored_rows
WHERE NOT is_pending
