-- The register's code lists: first digit of the legal category, headcount band, size category,
-- social-economy status and administrative state.
SELECT list, unnest(codes) AS code, label
FROM (
    VALUES
        (
            'legal form', ['0'],
            'Organisme de placement collectif en valeurs mobilières sans personnalité morale'
        ),
        ('legal form', ['1'], 'Entrepreneur individuel'),
        ('legal form', ['2'], 'Groupement de droit privé non doté de la personnalité morale'),
        ('legal form', ['3'], 'Personne morale de droit étranger'),
        ('legal form', ['4'], 'Personne morale de droit public soumise au droit commercial'),
        ('legal form', ['5'], 'Société commerciale'),
        ('legal form', ['6'], 'Autre personne morale immatriculée au RCS'),
        ('legal form', ['7'], 'Personne morale et organisme soumis au droit administratif'),
        ('legal form', ['8'], 'Organisme privé spécialisé'),
        ('legal form', ['9'], 'Groupement de droit privé'),
        ('headcount', ['00'], 'Sans salarié'),
        ('headcount', ['01', '02', '03'], '1 à 9 salariés'),
        ('headcount', ['11', '12'], '10 à 49 salariés'),
        ('headcount', ['21', '22'], '50 à 199 salariés'),
        ('headcount', ['31', '32'], '200 à 499 salariés'),
        ('headcount', ['41', '42'], '500 à 1999 salariés'),
        ('headcount', ['51', '52', '53'], '2000 salariés et plus'),
        ('size', ['PME'], 'Petites et Moyennes Entreprises'),
        ('size', ['ETI'], 'Entreprises de Taille Intermédiaire'),
        ('size', ['GE'], 'Grandes Entreprises'),
        ('social economy', ['N'], 'NON'),
        ('social economy', ['O'], 'OUI'),
        ('state', ['A'], 'ACTIF'),
        ('state', ['C'], 'CESSÉ')
) AS c (list, codes, label)
