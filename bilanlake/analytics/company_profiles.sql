-- uses: dated_mart
SELECT
    siren,
    secteur_activite,
    len(closings) AS statement_count,
    closings[1] AS first_closing,
    closings[-1] AS last_closing,
    [y::INT FOR y IN range(years[1], years[-1]) IF NOT list_contains(years, y)] AS missing_years,
    scores,
    revenues[-1] AS last_revenue,
    CASE WHEN years[-1] > years[1] AND revenues[1] > 0 THEN
        100 * (pow(revenues[-1] / revenues[1], 1 / (years[-1] - years[1])) - 1)
    END AS annual_growth_pct
FROM (
    SELECT
        siren,
        secteur_activite,
        list(date_cloture_exercice ORDER BY date_cloture_exercice) AS closings,
        list(closing_year ORDER BY date_cloture_exercice) AS years,
        list(score_risque_simple ORDER BY date_cloture_exercice) AS scores,
        list(chiffre_d_affaires ORDER BY date_cloture_exercice) AS revenues
    FROM dated_mart
    GROUP BY ALL
)
