SELECT DISTINCT ON (siren, date_cloture_exercice) *
FROM ratios_inpi_raw
WHERE siren IS NOT NULL AND date_cloture_exercice IS NOT NULL
ORDER BY extraction_timestamp DESC NULLS LAST, COLUMNS(*)
