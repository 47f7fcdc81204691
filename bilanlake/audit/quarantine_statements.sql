-- uses: editions, scored_rows, clean_ratios
SELECT
    siren, date_cloture_exercice, chiffre_d_affaires, type_bilan,
    if(missing_columns = [], 'duplicate', 'incomplete') AS reason, missing_columns
FROM scored_rows
JOIN editions ON edition = 'latest' AND pinned_at IS NOT DISTINCT FROM extraction_timestamp
WHERE NOT is_pending
EXCEPT ALL
SELECT siren, date_cloture_exercice, chiffre_d_affaires, type_bilan, 'duplicate', []
FROM clean_ratios
