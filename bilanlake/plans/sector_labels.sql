-- uses: labelled_rows
SELECT siren, extraction_timestamp, activiteprincipaleunitelegale, secteur_activite
FROM labelled_rows
WHERE NOT is_pending AND activiteprincipaleunitelegale NOT LIKE '00%'
