-- uses: dated_mart
SELECT
    secteur_activite,
    closing_year,
    count(*) AS statement_count,
    weighted_avg(rotation_des_stocks_jours, chiffre_d_affaires) AS stock_days,
    weighted_avg(credit_clients_jours, chiffre_d_affaires) AS customer_days,
    weighted_avg(credit_fournisseurs_jours, chiffre_d_affaires) AS supplier_days,
    weighted_avg(cycle_conversion_tresorerie_jours, chiffre_d_affaires) AS cash_cycle_days,
    avg((zone_credit_fournisseurs = 'LONG')::INT) AS slow_payer_share
FROM dated_mart
WHERE chiffre_d_affaires > 0 AND isfinite(rotation_des_stocks_jours)
    AND isfinite(credit_clients_jours) AND isfinite(credit_fournisseurs_jours)
GROUP BY secteur_activite, closing_year
