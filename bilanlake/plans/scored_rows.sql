-- Every raw statement row and every row of the pending delivery, with all 24 indicators.
-- NaN sorts above every number here, so each alert on a high value excludes it.
-- uses: statement_rows, bands
WITH counted AS MATERIALIZED (
    SELECT
        * EXCLUDE (cells),
        row_number() OVER () AS row_id,
        ((taux_d_endettement > 150 AND NOT isnan(taux_d_endettement)) IS TRUE)::BIGINT
            + ((autonomie_financiere < 15) IS TRUE)::INT
            + ((ratio_de_liquidite < 1) IS TRUE)::INT
            + ((capacite_de_remboursement > 5 AND NOT isnan(capacite_de_remboursement)) IS TRUE)::INT
            + ((
                poids_bfr_exploitation_sur_ca_jours > 60
                AND NOT isnan(poids_bfr_exploitation_sur_ca_jours)
            ) IS TRUE)::INT AS alerts
    FROM statement_rows
), measures AS (
    SELECT row_id, unnest([
        ('margin', 'operating margin', marge_ebe),
        ('self-financing', 'self-financing', caf_sur_ca),
        ('liquidity', 'liquidity', ratio_de_liquidite),
        ('repayment', 'repayment', capacite_de_remboursement),
        ('need zone', 'working-capital zone', poids_bfr_exploitation_sur_ca_jours),
        ('need class', 'working-capital class', poids_bfr_exploitation_sur_ca_jours),
        ('stock', 'stock', rotation_des_stocks_jours),
        ('customers', 'payment term', credit_clients_jours),
        ('suppliers', 'payment term', credit_fournisseurs_jours),
        ('class', 'risk class', 20 * alerts),
        ('signal', 'risk signal', 20 * alerts)
    ]::STRUCT(measure VARCHAR, scale VARCHAR, figure DOUBLE)[], recursive := true)
    FROM counted
), banded AS (
    SELECT row_id, map_from_entries(list((measure, label))) AS band
    FROM (
        SELECT row_id, measure, arg_min(label, upper_limit) AS label
        FROM measures
        JOIN bands USING (scale)
        WHERE if(inclusive, figure <= upper_limit, figure < upper_limit)
        GROUP BY ALL
    )
    GROUP BY row_id
)
SELECT
    counted.* EXCLUDE (row_id, alerts),
    marge_brute / nullif(chiffre_d_affaires, 0) AS marge_brute_sur_ca,
    resultat_net / nullif(chiffre_d_affaires, 0) AS resultat_net_sur_ca,
    coalesce(band['margin'], '>20%') AS classe_marge_ebe,
    CASE
        WHEN taux_d_endettement + autonomie_financiere IS NULL THEN 'NON CLASSE'
        WHEN isnan(autonomie_financiere) THEN 'RISQUE ÉLEVÉ'
        WHEN taux_d_endettement <= 80 AND autonomie_financiere >= 25 THEN 'SAIN'
        WHEN taux_d_endettement <= 150 AND autonomie_financiere >= 15 THEN 'VIGILANCE'
        ELSE 'RISQUE ÉLEVÉ'
    END AS zone_solvabilite,
    (taux_d_endettement > 80 AND NOT isnan(taux_d_endettement)) IS TRUE AS alerte_endettement_flag,
    (autonomie_financiere < 20) IS TRUE AS alerte_autonomie_flag,
    alerte_endettement_flag OR alerte_autonomie_flag AS alerte_solvabilite,
    coalesce(band['liquidity'], 'NON CLASSE') AS zone_liquidite,
    (ratio_de_liquidite < 1) IS TRUE AS alerte_liquidite_flag,
    coalesce(band['self-financing'], 'NON CLASSE') AS classe_caf_sur_ca,
    coalesce(band['repayment'], 'NON CLASSE') AS zone_capacite_remboursement,
    rotation_des_stocks_jours + credit_clients_jours - credit_fournisseurs_jours
        AS cycle_conversion_tresorerie_jours,
    coalesce(band['need zone'], 'NON CLASSE') AS zone_bfr_jours,
    (poids_bfr_exploitation_sur_ca_jours > 60 AND NOT isnan(poids_bfr_exploitation_sur_ca_jours))
        IS TRUE AS alerte_bfr,
    coalesce(band['need class'], '>40 j') AS classe_bfr_jours,
    coalesce(band['stock'], 'NON CLASSE') AS zone_rotation_stocks,
    coalesce(band['customers'], 'NON CLASSE') AS zone_credit_clients,
    coalesce(band['suppliers'], 'NON CLASSE') AS zone_credit_fournisseurs,
    (resultat_net < 0) IS TRUE AS alerte_resultat_net_negatif,
    (capacite_de_remboursement > 5 AND NOT isnan(capacite_de_remboursement))
        IS TRUE AS alerte_remboursement_flag,
    alerts AS nb_alertes_dures,
    20 * alerts AS score_risque_simple,
    band['class'] AS classe_risque_globale,
    band['signal'] AS signal_risque
FROM counted
JOIN banded USING (row_id)
