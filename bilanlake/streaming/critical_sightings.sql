-- Every raw row that may raise an alert, as the alert that it would raise.
-- uses: scored_rows, clean_companies
SELECT
    siren, date_cloture_exercice, score_risque_simple, s.extraction_timestamp, secteur_activite,
    etat_administratif
FROM scored_rows AS s
LEFT JOIN clean_companies USING (siren)
WHERE NOT is_pending AND missing_columns = [] AND signal_risque = 'Critique'
