-- uses: dated_mart
SELECT
    s.siren,
    s.date_cloture_exercice,
    count(*) AS statement_count,
    avg(p.chiffre_d_affaires) AS mean_revenue,
    100 * sum(p.resultat_net) / nullif(sum(p.chiffre_d_affaires), 0) AS net_margin_pct,
    avg(p.score_risque_simple) AS mean_score,
    max(p.score_risque_simple) AS worst_score
FROM dated_mart AS s
JOIN dated_mart AS p
    ON p.siren = s.siren AND p.date_cloture_exercice <= s.date_cloture_exercice
    AND p.closing_year >= s.closing_year - 2
GROUP BY ALL
