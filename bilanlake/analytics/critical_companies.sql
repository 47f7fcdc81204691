-- uses: full_mart, last_statements
SELECT
    siren, date_cloture_exercice, nomunitelegale, secteur_activite, categorie_effectif,
    etat_administratif, score_risque_simple, chiffre_d_affaires, chiffre_d_affaires_n1,
    taux_croissance_ca,
    (SELECT count(*) FROM full_mart AS m WHERE m.siren = l.siren AND m.signal_risque = 'Critique')
        AS critical_statements
FROM last_statements AS l
WHERE signal_risque = 'Critique'
