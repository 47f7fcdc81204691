-- The headline columns of the mart, in each edition.
-- uses: mart_editions
SELECT
    edition, siren, date_cloture_exercice, chiffre_d_affaires, resultat_net, type_bilan,
    extraction_timestamp, extraction_date, marge_brute_sur_ca, zone_solvabilite, alerte_solvabilite,
    zone_liquidite, cycle_conversion_tresorerie_jours, score_risque_simple, signal_risque,
    chiffre_d_affaires_n1, resultat_net_n1, taux_croissance_ca, taux_croissance_resultat_net,
    nomunitelegale, categoriejuridique, sexeunitelegale, secteur_activite, categorie_effectif,
    categorie_entreprise, ess_recodee, etat_administratif
FROM mart_editions
