-- uses: full_mart
WITH figures AS (
    SELECT siren, date_cloture_exercice, secteur_activite, ratio, figure
    FROM full_mart
    UNPIVOT (figure FOR ratio IN (
        marge_ebe, taux_d_endettement, autonomie_financiere, ratio_de_liquidite,
        poids_bfr_exploitation_sur_ca_jours
    ))
    QUALIFY bool_and(isfinite(figure)) OVER (PARTITION BY siren, date_cloture_exercice)
), ranks AS (
    SELECT *, avg(place) OVER (PARTITION BY secteur_activite, ratio, figure) AS mean_rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY secteur_activite, ratio ORDER BY figure) AS place
        FROM figures
    )
)
SELECT
    a.secteur_activite,
    a.ratio AS ratio_a,
    b.ratio AS ratio_b,
    count(*) AS statement_count,
    CASE WHEN min(a.figure) < max(a.figure) AND min(b.figure) < max(b.figure) THEN
        corr(a.mean_rank, b.mean_rank)
    END AS correlation
FROM ranks AS a
JOIN ranks AS b USING (siren, date_cloture_exercice)
WHERE a.ratio < b.ratio
GROUP BY ALL
