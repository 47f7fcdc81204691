-- uses: mart_editions
SELECT * EXCLUDE (edition) FROM mart_editions WHERE edition = 'latest'
