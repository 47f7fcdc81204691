-- uses: editions, mart_editions
SELECT
    pinned_at AS extraction_timestamp,
    count(siren) AS statement_count,
    count(DISTINCT siren) AS company_count,
    count(*) FILTER (signal_risque = 'Critique') AS critical_count,
    count(*) FILTER (taux_croissance_ca > 0) AS growing_count,
    coalesce(sum(chiffre_d_affaires), 0)::BIGINT AS total_revenue,
    avg(score_risque_simple) AS mean_score
FROM editions
LEFT JOIN mart_editions USING (edition)
WHERE edition LIKE 'at %' AND pinned_at IN (SELECT extraction_timestamp FROM ratios_inpi_raw)
GROUP BY pinned_at
