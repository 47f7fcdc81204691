-- uses: company_years
WITH losses AS (
    SELECT *, closing_year - rank() OVER (PARTITION BY siren ORDER BY closing_year) AS run
    FROM company_years
    WHERE resultat_net < 0
), streaks AS (
    SELECT
        siren,
        min(closing_year) AS first_year,
        max(closing_year) AS last_year,
        count(*)::INT AS year_count,
        sum(resultat_net)::BIGINT AS total_loss,
        max(score_risque_simple) AS worst_score
    FROM losses
    GROUP BY siren, run
)
SELECT
    *,
    EXISTS (FROM company_years AS y WHERE y.siren = s.siren AND y.closing_year = s.last_year + 1)
        AS recovered
FROM streaks AS s
WHERE year_count >= 2
