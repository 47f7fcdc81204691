-- uses: clean_ratios, clean_companies
SELECT
    siren,
    count(date_cloture_exercice) AS statement_count,
    max(date_cloture_exercice) AS last_closing,
    sum(chiffre_d_affaires)::BIGINT AS total_revenue,
    secteur_activite,
    etat_administratif
FROM clean_ratios
FULL JOIN clean_companies USING (siren)
GROUP BY ALL
