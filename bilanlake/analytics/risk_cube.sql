-- uses: dated_mart
SELECT
    closing_year,
    secteur_activite,
    categorie_entreprise,
    ess_recodee,
    count(*) AS statement_count,
    count(DISTINCT siren) AS company_count,
    avg(score_risque_simple) AS mean_score,
    count(*) FILTER (signal_risque = 'Critique') AS critical_count,
    sum(if(signal_risque = 'Critique', chiffre_d_affaires, 0))::BIGINT AS critical_revenue,
    sum(chiffre_d_affaires)::BIGINT AS total_revenue
FROM dated_mart
GROUP BY CUBE (closing_year, secteur_activite, categorie_entreprise, ess_recodee)
HAVING count(*) > 0
