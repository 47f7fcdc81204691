-- Each company's last statement.
-- uses: dated_mart
SELECT * FROM dated_mart
QUALIFY date_cloture_exercice = max(date_cloture_exercice) OVER (PARTITION BY siren)
