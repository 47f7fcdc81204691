-- uses: statement_editions
WITH sides AS (
    SELECT
        edition, siren, date_cloture_exercice, chiffre_d_affaires, signal_risque,
        list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS texts,
        [if(cell = '-0.0', '0.0', cell) FOR cell IN texts[4:24]] AS cells
    FROM statement_editions
)
SELECT
    siren,
    date_cloture_exercice,
    CASE WHEN o.cells IS NULL THEN 'added' WHEN n.cells IS NULL THEN 'removed' ELSE 'changed' END
        AS outcome,
    list_filter(
        [
            'chiffre_d_affaires', 'marge_brute', 'ebe', 'ebit', 'resultat_net',
            'taux_d_endettement', 'ratio_de_liquidite', 'ratio_de_vetuste', 'autonomie_financiere',
            'poids_bfr_exploitation_sur_ca', 'couverture_des_interets', 'caf_sur_ca',
            'capacite_de_remboursement', 'marge_ebe', 'resultat_courant_avant_impots_sur_ca',
            'poids_bfr_exploitation_sur_ca_jours', 'rotation_des_stocks_jours',
            'credit_clients_jours', 'credit_fournisseurs_jours', 'type_bilan', 'confidentiality'
        ],
        lambda name, i: o.edition <> n.edition AND o.cells[i] IS DISTINCT FROM n.cells[i]
    ) AS changed_columns,
    o.chiffre_d_affaires AS old_revenue,
    n.chiffre_d_affaires AS new_revenue,
    o.signal_risque AS old_signal,
    n.signal_risque AS new_signal
FROM (SELECT * FROM sides WHERE edition = 'previous') AS o
FULL JOIN (SELECT * FROM sides WHERE edition = 'latest') AS n USING (siren, date_cloture_exercice)
WHERE o.cells IS DISTINCT FROM n.cells
