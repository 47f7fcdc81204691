-- uses: dated_mart
WITH statements AS (
    SELECT
        siren, date_cloture_exercice, secteur_activite, categorie_effectif, closing_year,
        chiffre_d_affaires AS revenue,
        if(isfinite(marge_ebe), marge_ebe, NULL) AS margin,
        if(isfinite(taux_d_endettement), taux_d_endettement, NULL) AS debt
    FROM dated_mart
)
SELECT
    s.siren,
    s.date_cloture_exercice,
    count(*) AS peer_count,
    avg((p.revenue < s.revenue)::INT + (p.revenue = s.revenue)::INT / 2) AS revenue_percentile,
    avg((p.margin < s.margin)::INT + (p.margin = s.margin)::INT / 2) AS margin_percentile,
    avg((p.debt < s.debt)::INT + (p.debt = s.debt)::INT / 2) AS debt_percentile
FROM statements AS s
JOIN statements AS p USING (secteur_activite, categorie_effectif, closing_year)
GROUP BY ALL
