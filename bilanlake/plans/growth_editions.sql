-- Clean statements beside the company's previous one, in each edition.
-- uses: statement_editions
SELECT
    s.*,
    p.chiffre_d_affaires AS chiffre_d_affaires_n1,
    p.resultat_net AS resultat_net_n1,
    (s.chiffre_d_affaires::HUGEINT - p.chiffre_d_affaires) / nullif(p.chiffre_d_affaires, 0) * 100
        AS taux_croissance_ca,
    (s.resultat_net::HUGEINT - p.resultat_net) / nullif(p.resultat_net, 0) * 100
        AS taux_croissance_resultat_net
FROM statement_editions AS s
ASOF LEFT JOIN statement_editions AS p
    ON s.edition = p.edition AND s.siren = p.siren
    AND s.date_cloture_exercice > p.date_cloture_exercice
