-- uses: editions, labelled_rows, clean_ratios, clean_companies
WITH chosen AS (
    SELECT siren, is_complete
    FROM labelled_rows
    JOIN editions ON edition = 'latest' AND (pinned_at IS NULL OR pinned_at = extraction_timestamp)
    WHERE NOT is_pending
)
SELECT
    siren,
    CASE
        WHEN siren IN (SELECT siren FROM chosen WHERE is_complete) THEN 'unassigned_activity'
        WHEN siren IN (SELECT siren FROM chosen) THEN 'incomplete'
        WHEN siren IN (SELECT siren FROM stock_entreprises_raw) THEN 'other_snapshot'
        ELSE 'unknown'
    END AS reason,
    count(*) AS statement_count,
    max(date_cloture_exercice) AS last_closing,
    sum(chiffre_d_affaires)::BIGINT AS total_revenue
FROM clean_ratios
ANTI JOIN clean_companies USING (siren)
GROUP BY siren
