-- The broad sectors, each with its inclusive ranges of two-digit activity divisions.
SELECT sector, printf('%02d', unnest(generate_series(span[1], span[2]))) AS division
FROM (
    SELECT sector, unnest(spans) AS span
    FROM (
        VALUES
            ('Secteur primaire_Ressources naturelles', [[1, 3], [5, 9]]),
            ('Industrie, énergie & environnement', [[10, 33], [35, 39]]),
            ('Bâtiment & infrastructures', [[41, 43]]),
            ('Commerce, transport & tourisme', [[45, 47], [49, 53], [55, 56]]),
            ('Économie de la connaissance, finance & immobilier', [[58, 66], [68, 75]]),
            ('Services publics, sociaux & à la population', [[77, 82], [84, 88], [90, 96]]),
            ('Économie domestique & extraterritoriale', [[97, 99]])
    ) AS s (sector, spans)
)
