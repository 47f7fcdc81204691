-- uses: company_editions
SELECT * EXCLUDE (edition) FROM company_editions WHERE edition = 'latest'
