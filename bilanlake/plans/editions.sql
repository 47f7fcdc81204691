-- The ways in which the jobs choose rows: a snapshot (null for all rows), and which pending
-- deliveries count as loaded. Each past snapshot is an edition too, named by its instant.
WITH snapshots AS (
    SELECT DISTINCT extraction_timestamp AS instant FROM ratios_inpi_raw WHERE instant IS NOT NULL
), newest AS (
    SELECT
        max(instant) AS latest,
        list(instant ORDER BY instant DESC)[2] AS previous,
        max(instant) FILTER (instant = TIMESTAMPTZ '2025-12-03 14:30:15+00') AS requested,
        (SELECT max(TIMESTAMPTZ '2026-10-01 02:00:00+00') FROM ratios_inpi) AS delivered
    FROM snapshots
)
SELECT 'latest' AS edition, latest AS pinned_at, false AS new_statements, false AS new_register
FROM newest
UNION ALL SELECT 'previous', previous, false, false FROM newest WHERE previous IS NOT NULL
UNION ALL SELECT 'requested', coalesce(requested, latest), false, false FROM newest
UNION ALL SELECT 'all history', NULL, false, false
UNION ALL SELECT 'refreshed', greatest(latest, delivered), true, true FROM newest
UNION ALL SELECT 'ratios_inpi', greatest(latest, delivered), true, false FROM newest
UNION ALL SELECT 'stock_entreprises', latest, false, true FROM newest
UNION ALL SELECT 'at ' || epoch_us(instant), instant, false, false
FROM (SELECT instant FROM snapshots UNION SELECT extraction_timestamp FROM stock_entreprises_raw)
WHERE instant IS NOT NULL
