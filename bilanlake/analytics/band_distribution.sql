-- uses: dated_mart
SELECT closing_year, indicator, band, count(*) AS statement_count, count(*) / in_year AS share
FROM (SELECT *, count(*) OVER (PARTITION BY closing_year) AS in_year FROM dated_mart)
UNPIVOT (band FOR indicator IN (
    classe_marge_ebe, zone_solvabilite, zone_liquidite, classe_caf_sur_ca,
    zone_capacite_remboursement, zone_bfr_jours, classe_bfr_jours, zone_rotation_stocks,
    zone_credit_clients, zone_credit_fournisseurs, classe_risque_globale, signal_risque
))
GROUP BY closing_year, indicator, band, in_year
