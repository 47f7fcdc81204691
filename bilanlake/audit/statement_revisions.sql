-- uses: statement_editions
SELECT
    siren,
    date_cloture_exercice,
    instants[1] AS first_seen,
    instants[-1] AS last_seen,
    len(instants) AS snapshot_count,
    (make_timestamp(epoch_us(instants[1]))::DATE - date_cloture_exercice)::INT AS delay_days,
    len([i FOR i IN range(1, len(amounts)) IF amounts[i] <> amounts[i + 1]]) AS revision_count,
    amounts[1][1] AS first_revenue,
    amounts[-1][1] AS last_revenue
FROM (
    SELECT
        siren,
        date_cloture_exercice,
        list(extraction_timestamp ORDER BY extraction_timestamp) AS instants,
        list(
            [chiffre_d_affaires, marge_brute, ebe, ebit, resultat_net] ORDER BY extraction_timestamp
        ) AS amounts
    FROM statement_editions
    WHERE edition LIKE 'at %'
    GROUP BY ALL
)
