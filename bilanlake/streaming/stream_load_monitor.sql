-- uses: scored_rows
SELECT
    make_timestamp(epoch_us(extraction_timestamp))::DATE AS load_day,
    count(*) AS row_count,
    count(*) FILTER (missing_columns <> []) AS incomplete_count,
    count(*) FILTER (list_bool_or([
        NOT isfinite(ratio) FOR ratio IN [
            taux_d_endettement, ratio_de_liquidite, ratio_de_vetuste, autonomie_financiere,
            poids_bfr_exploitation_sur_ca, couverture_des_interets, caf_sur_ca,
            capacite_de_remboursement, marge_ebe, resultat_courant_avant_impots_sur_ca,
            poids_bfr_exploitation_sur_ca_jours, rotation_des_stocks_jours, credit_clients_jours,
            credit_fournisseurs_jours
        ]
    ])) AS nonfinite_count,
    count(*) FILTER (chiffre_d_affaires < 0) AS negative_revenue_count,
    min(extraction_timestamp) AS first_snapshot,
    max(extraction_timestamp) AS last_snapshot
FROM scored_rows
WHERE NOT is_pending
GROUP BY load_day
