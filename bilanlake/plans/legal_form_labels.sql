-- uses: labelled_rows
SELECT siren, extraction_timestamp, categoriejuridiqueunitelegale, categoriejuridique
FROM labelled_rows
WHERE NOT is_pending
