-- The winning complete version of each statement, in each edition.
-- uses: editions, scored_rows
SELECT edition, s.* EXCLUDE (is_pending, missing_columns)
FROM editions
JOIN scored_rows AS s
    ON (pinned_at IS NULL OR pinned_at = extraction_timestamp) AND (new_statements OR NOT is_pending)
WHERE missing_columns = []
QUALIFY 1 = row_number() OVER (
    PARTITION BY edition, siren, date_cloture_exercice
    ORDER BY
        extraction_timestamp DESC NULLS LAST, chiffre_d_affaires, marge_brute, ebe, ebit,
        resultat_net, taux_d_endettement, ratio_de_liquidite, ratio_de_vetuste,
        autonomie_financiere, poids_bfr_exploitation_sur_ca, couverture_des_interets, caf_sur_ca,
        capacite_de_remboursement, marge_ebe, resultat_courant_avant_impots_sur_ca,
        poids_bfr_exploitation_sur_ca_jours, rotation_des_stocks_jours, credit_clients_jours,
        credit_fournisseurs_jours, type_bilan, confidentiality, extraction_date
)
