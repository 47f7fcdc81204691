-- uses: dated_mart
WITH points AS (
    SELECT *, unnest([
        ['headline'],
        ['yearly_trend', closing_year::VARCHAR],
        ['sectors', secteur_activite],
        ['sector_trends', closing_year::VARCHAR, secteur_activite],
        ['company_sizes', categorie_entreprise],
        ['headcounts', categorie_effectif],
        ['legal_forms', categoriejuridique],
        ['social_economy', ess_recodee],
        ['company_states', etat_administratif],
        ['operating_margins', classe_marge_ebe],
        ['self_financing', classe_caf_sur_ca],
        ['solvency', secteur_activite, zone_solvabilite],
        ['liquidity', secteur_activite, zone_liquidite],
        ['debt_repayment', secteur_activite, zone_capacite_remboursement],
        ['working_capital', secteur_activite, zone_bfr_jours],
        ['working_capital_days', classe_bfr_jours],
        ['stock_turnover', secteur_activite, zone_rotation_stocks],
        ['payment_terms', zone_credit_clients, zone_credit_fournisseurs],
        ['risk_classes', secteur_activite, classe_risque_globale],
        ['risk_signals', closing_year::VARCHAR, signal_risque]
    ]) AS point
    FROM dated_mart
)
SELECT
    point[1] AS chart,
    point[2] AS category,
    point[3] AS series,
    count(*) AS statement_count,
    count(DISTINCT siren) AS company_count,
    sum(chiffre_d_affaires)::BIGINT AS total_revenue,
    sum(resultat_net)::BIGINT AS total_net_income,
    100 * sum(ebe) / nullif(total_revenue, 0) AS ebe_margin_pct,
    100 * sum(resultat_net) / nullif(total_revenue, 0) AS net_margin_pct,
    avg(cycle_conversion_tresorerie_jours) FILTER (isfinite(cycle_conversion_tresorerie_jours))
        AS mean_cash_cycle_days,
    avg(score_risque_simple) AS mean_score,
    avg((signal_risque = 'Critique')::INT) AS critical_share,
    avg(taux_croissance_ca) AS mean_revenue_growth_pct,
    avg(taux_croissance_resultat_net) AS mean_net_income_growth_pct,
    avg(alerte_endettement_flag::INT) AS alerte_endettement_flag_share,
    avg(alerte_autonomie_flag::INT) AS alerte_autonomie_flag_share,
    avg(alerte_solvabilite::INT) AS alerte_solvabilite_share,
    avg(alerte_liquidite_flag::INT) AS alerte_liquidite_flag_share,
    avg(alerte_bfr::INT) AS alerte_bfr_share,
    avg(alerte_resultat_net_negatif::INT) AS alerte_resultat_net_negatif_share,
    avg(alerte_remboursement_flag::INT) AS alerte_remboursement_flag_share
FROM points
GROUP BY point
