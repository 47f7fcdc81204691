-- uses: labelled_rows
SELECT
    extraction_timestamp,
    societemissionunitelegale,
    count(*) AS row_count,
    count(DISTINCT siren) AS company_count
FROM labelled_rows
WHERE is_pending OR extraction_timestamp IS DISTINCT FROM TIMESTAMPTZ '2026-10-01 02:00:00+00'
GROUP BY ALL
