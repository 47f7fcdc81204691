-- uses: company_years
SELECT
    secteur_activite,
    closing_year,
    coalesce(sum(earlier), 0)::BIGINT AS previous_revenue,
    coalesce(sum(later) FILTER (earlier IS NULL), 0)::BIGINT AS entrant_revenue,
    coalesce(sum(earlier) FILTER (later IS NULL), 0)::BIGINT AS leaver_revenue,
    coalesce(sum(later - earlier) FILTER (later > earlier), 0)::BIGINT AS revenue_gained,
    coalesce(sum(earlier - later) FILTER (later < earlier), 0)::BIGINT AS revenue_lost,
    coalesce(sum(later), 0)::BIGINT AS current_revenue
FROM (SELECT siren, secteur_activite, closing_year, chiffre_d_affaires AS later FROM company_years)
FULL JOIN (
    SELECT siren, secteur_activite, closing_year + 1 AS closing_year, chiffre_d_affaires AS earlier
    FROM company_years AS y
    WHERE y.closing_year < final_year
) USING (siren, secteur_activite, closing_year)
GROUP BY ALL
