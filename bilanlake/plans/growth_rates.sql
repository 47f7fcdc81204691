-- uses: growth_editions
SELECT
    siren, date_cloture_exercice, chiffre_d_affaires, resultat_net, chiffre_d_affaires_n1,
    resultat_net_n1, taux_croissance_ca, taux_croissance_resultat_net
FROM growth_editions
WHERE edition = 'latest'
