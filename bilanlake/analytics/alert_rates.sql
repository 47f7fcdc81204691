-- uses: last_statements
SELECT
    categoriejuridique,
    categorie_effectif,
    alert,
    count(*) AS company_count,
    count(*) FILTER (fires) AS flagged_count,
    avg(fires::INT) AS flagged_share,
    sum(if(fires, chiffre_d_affaires, 0))::BIGINT AS flagged_revenue,
    count(*) FILTER (fires AND signal_risque = 'OK') AS flagged_but_ok
FROM last_statements
UNPIVOT (fires FOR alert IN (
    alerte_endettement_flag, alerte_autonomie_flag, alerte_solvabilite, alerte_liquidite_flag,
    alerte_bfr, alerte_resultat_net_negatif, alerte_remboursement_flag
))
GROUP BY ALL
