-- uses: figure_editions
SELECT * EXCLUDE (edition) FROM figure_editions WHERE edition = 'latest'
