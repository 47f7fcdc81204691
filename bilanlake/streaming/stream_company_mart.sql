-- uses: company_mart_all_history
SELECT * FROM company_mart_all_history
