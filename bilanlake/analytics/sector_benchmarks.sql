-- uses: dated_mart
SELECT
    secteur_activite,
    closing_year,
    measure_name,
    count(*) AS value_count,
    quantile_cont(figure, 0.25) AS q1,
    quantile_cont(figure, 0.5) AS q2,
    quantile_cont(figure, 0.75) AS q3
FROM dated_mart
UNPIVOT (figure FOR measure_name IN (
    taux_croissance_ca, marge_ebe, taux_d_endettement, autonomie_financiere, ratio_de_liquidite,
    poids_bfr_exploitation_sur_ca_jours
))
WHERE isfinite(figure)
GROUP BY ALL
