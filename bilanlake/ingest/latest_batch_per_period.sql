-- uses: file_catalog
SELECT period, max(batch_id) AS latest_batch_id, count(DISTINCT batch_id) AS batch_count
FROM (SELECT *, unnest(['all', left(batch_id, 7), batch_date]) AS period FROM file_catalog)
WHERE period = 'all' OR starts_with(batch_id, folder_year || '-' || folder_month)
GROUP BY period
