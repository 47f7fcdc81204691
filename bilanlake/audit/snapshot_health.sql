WITH records AS (
    SELECT 'ratios_inpi' AS source, extraction_timestamp, count(*) AS copies
    FROM ratios_inpi_raw
    GROUP BY extraction_timestamp, siren, date_cloture_exercice
    UNION ALL
    SELECT 'stock_entreprises', extraction_timestamp, count(*)
    FROM stock_entreprises_raw
    GROUP BY extraction_timestamp, siren
), snapshots AS (
    SELECT
        source,
        extraction_timestamp,
        sum(copies)::BIGINT AS row_count,
        count(*) AS record_count,
        bool_and(copies > 1) AS loaded_twice
    FROM records
    WHERE extraction_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    source,
    extraction_timestamp,
    row_count,
    record_count,
    record_count / expected AS coverage,
    coalesce(coverage < 0.8, false) AS cut_short,
    loaded_twice,
    NOT EXISTS (
        FROM snapshots AS o
        WHERE o.source <> s.source AND o.extraction_timestamp = s.extraction_timestamp
    ) AS unpaired
FROM (
    SELECT *, (
        SELECT max(o.record_count / 1.25 ^ (
            greatest(epoch(o.extraction_timestamp) - epoch(s.extraction_timestamp), 0) / 31536000
        ))
        FROM snapshots AS o
        WHERE o.source = s.source AND o.extraction_timestamp <> s.extraction_timestamp
    ) AS expected
    FROM snapshots AS s
) AS s
