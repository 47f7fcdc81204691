-- uses: scored_rows
SELECT
    if(is_pending, 'delivery', 'history') AS origin,
    siren,
    date_cloture_exercice,
    chiffre_d_affaires,
    coalesce(s.extraction_timestamp, TIMESTAMPTZ '2026-10-01 02:00:00+00') AS extraction_timestamp,
    if(s.extraction_timestamp IS NULL, DATE '2026-10-01', s.extraction_date) AS extraction_date
FROM scored_rows AS s
