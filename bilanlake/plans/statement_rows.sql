-- Every raw statement row and every row of the pending delivery, with its missing columns.
SELECT
    *,
    list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
    list_where(
        [
            'siren', 'date_cloture_exercice', 'chiffre_d_affaires', 'marge_brute', 'ebe', 'ebit',
            'resultat_net', 'taux_d_endettement', 'ratio_de_liquidite', 'ratio_de_vetuste',
            'autonomie_financiere', 'poids_bfr_exploitation_sur_ca', 'couverture_des_interets',
            'caf_sur_ca', 'capacite_de_remboursement', 'marge_ebe',
            'resultat_courant_avant_impots_sur_ca', 'poids_bfr_exploitation_sur_ca_jours',
            'rotation_des_stocks_jours', 'credit_clients_jours', 'credit_fournisseurs_jours',
            'type_bilan'
        ],
        [cell IS NULL FOR cell IN cells[:22]]
    ) AS missing_columns
FROM (
    SELECT *, false AS is_pending FROM ratios_inpi_raw
    UNION ALL
    SELECT *, TIMESTAMPTZ '2026-10-01 02:00:00+00', DATE '2026-10-01', true FROM ratios_inpi
)
