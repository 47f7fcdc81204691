SELECT
    rank() OVER (ORDER BY clock DESC) AS recency,
    strftime(clock, '%Y-%m-%d %H:%M:%S') AS snapshot_text,
    strftime(clock, '%Y-%m-%d') AS snapshot_date,
    strftime(clock, '%H:%M:%S') AS snapshot_time,
    if(clock = max(clock) OVER (), 'Plus récent', 'Disponible') AS status,
    count(*) OVER () AS total_snapshots
FROM (SELECT DISTINCT make_timestamp(epoch_us(extraction_timestamp)) AS clock FROM ratios_inpi_raw)
WHERE clock IS NOT NULL
QUALIFY recency <= 10
