-- uses: scored_rows
SELECT
    extraction_timestamp,
    siren,
    date_cloture_exercice,
    count(*) AS row_count,
    count(DISTINCT (
        chiffre_d_affaires, marge_brute, ebe, ebit, resultat_net, taux_d_endettement,
        ratio_de_liquidite, ratio_de_vetuste, autonomie_financiere, poids_bfr_exploitation_sur_ca,
        couverture_des_interets, caf_sur_ca, capacite_de_remboursement, marge_ebe,
        resultat_courant_avant_impots_sur_ca, poids_bfr_exploitation_sur_ca_jours,
        rotation_des_stocks_jours, credit_clients_jours, credit_fournisseurs_jours, type_bilan
    )) AS version_count,
    list_sort(list(DISTINCT type_bilan)) AS account_types,
    min(chiffre_d_affaires) AS min_revenue,
    max(chiffre_d_affaires) AS max_revenue,
    min(score_risque_simple) AS min_score,
    max(score_risque_simple) AS max_score
FROM scored_rows
WHERE NOT is_pending AND missing_columns = [] AND extraction_timestamp IS NOT NULL
GROUP BY ALL
HAVING version_count >= 2
