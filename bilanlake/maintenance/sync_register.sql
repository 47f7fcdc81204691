WITH target AS (
    SELECT DISTINCT ON (siren) * EXCLUDE (extraction_timestamp, extraction_date)
    FROM stock_entreprises_raw
    WHERE siren IS NOT NULL
        AND extraction_timestamp = (SELECT max(extraction_timestamp) FROM stock_entreprises_raw)
    ORDER BY COLUMNS(*)
), delivery AS (
    SELECT DISTINCT ON (siren) * EXCLUDE (societemissionunitelegale)
    FROM stock_entreprises
    WHERE siren IS NOT NULL
    ORDER BY COLUMNS(*)
)
SELECT *, if(siren IN (SELECT siren FROM target), 'updated', 'inserted') AS outcome
FROM (SELECT * FROM delivery EXCEPT SELECT * FROM target)
UNION ALL
SELECT *, 'deleted' FROM target WHERE siren NOT IN (SELECT siren FROM delivery)
