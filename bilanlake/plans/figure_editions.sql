-- The 25 stored columns of the clean statements, in each edition.
-- uses: statement_editions
SELECT
    edition, siren, date_cloture_exercice, chiffre_d_affaires, marge_brute, ebe, ebit, resultat_net,
    taux_d_endettement, ratio_de_liquidite, ratio_de_vetuste, autonomie_financiere,
    poids_bfr_exploitation_sur_ca, couverture_des_interets, caf_sur_ca, capacite_de_remboursement,
    marge_ebe, resultat_courant_avant_impots_sur_ca, poids_bfr_exploitation_sur_ca_jours,
    rotation_des_stocks_jours, credit_clients_jours, credit_fournisseurs_jours, type_bilan,
    confidentiality, extraction_timestamp, extraction_date
FROM statement_editions
