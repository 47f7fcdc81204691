-- uses: dated_mart
SELECT
    secteur_activite,
    closing_year,
    count(*) AS statement_count,
    count(DISTINCT siren) AS company_count,
    sum(chiffre_d_affaires)::BIGINT AS total_revenue,
    sum(resultat_net)::BIGINT AS total_net_income,
    100 * sum(marge_brute) / nullif(total_revenue, 0) AS gross_margin_pct,
    100 * sum(ebe) / nullif(total_revenue, 0) AS ebe_margin_pct,
    100 * sum(resultat_net) / nullif(total_revenue, 0) AS net_margin_pct,
    avg((resultat_net < 0)::INT) AS loss_share,
    100 * sum(chiffre_d_affaires::HUGEINT - chiffre_d_affaires_n1) FILTER (chiffre_d_affaires_n1 > 0)
        / sum(chiffre_d_affaires_n1) FILTER (chiffre_d_affaires_n1 > 0) AS growth_pct
FROM dated_mart
GROUP BY secteur_activite, closing_year
