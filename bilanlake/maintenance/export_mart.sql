-- uses: company_mart
SELECT
    siren, nomunitelegale, date_cloture_exercice, chiffre_d_affaires, resultat_net, type_bilan,
    extraction_timestamp, categoriejuridique, secteur_activite, categorie_effectif,
    categorie_entreprise, ess_recodee, etat_administratif, extraction_date, marge_brute_sur_ca,
    zone_solvabilite, alerte_solvabilite, zone_liquidite, cycle_conversion_tresorerie_jours,
    score_risque_simple, signal_risque, sexeunitelegale, taux_croissance_ca, chiffre_d_affaires_n1,
    resultat_net_n1, taux_croissance_resultat_net
FROM company_mart
