-- uses: headline_editions
SELECT * EXCLUDE (edition) FROM headline_editions WHERE edition = 'refreshed'
