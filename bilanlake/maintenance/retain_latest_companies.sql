SELECT DISTINCT ON (siren) *
FROM stock_entreprises_raw
WHERE siren IS NOT NULL
ORDER BY extraction_timestamp DESC NULLS LAST, COLUMNS(*)
