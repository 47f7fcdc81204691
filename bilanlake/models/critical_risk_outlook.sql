-- uses: company_years
WITH RECURSIVE chances AS (
    SELECT *, moves / sum(moves) OVER (PARTITION BY secteur_activite, score) AS chance
    FROM (
        SELECT
            a.secteur_activite,
            a.score_risque_simple AS score,
            b.score_risque_simple AS next_score,
            count(*) AS moves
        FROM company_years AS a
        JOIN company_years AS b ON b.siren = a.siren AND b.closing_year = a.closing_year + 1
        WHERE a.score_risque_simple < 80
        GROUP BY ALL
    )
), walk AS (
    SELECT *, 0 AS horizon, start_score AS score, 1::DOUBLE AS mass
    FROM (
        SELECT DISTINCT secteur_activite, unnest([0, 20, 40, 60])::BIGINT AS start_score
        FROM company_years
    )
    UNION ALL
    SELECT
        secteur_activite, start_score, horizon + 1, coalesce(next_score, score),
        sum(mass * coalesce(chance, 1))
    FROM walk
    LEFT JOIN chances USING (secteur_activite, score)
    WHERE horizon < 10
    GROUP BY ALL
)
SELECT secteur_activite, start_score, horizon, sum(if(score >= 80, mass, 0)) AS probability
FROM walk
WHERE horizon > 0
GROUP BY ALL
