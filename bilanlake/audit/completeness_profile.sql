WITH statement_gaps AS (
    SELECT
        row_number() OVER () AS row_id,
        extraction_timestamp,
        COLUMNS(* EXCLUDE (confidentiality, extraction_timestamp, extraction_date)) IS NULL
    FROM ratios_inpi_raw
), register_gaps AS (
    SELECT
        row_number() OVER () AS row_id,
        extraction_timestamp,
        COLUMNS(* EXCLUDE (
            nomunitelegale, sexeunitelegale, denominationunitelegale, datecreationunitelegale,
            extraction_timestamp, extraction_date
        )) IS NULL
    FROM stock_entreprises_raw
), cells AS (
    SELECT 'ratios_inpi_raw' AS table_name, * FROM statement_gaps
    UNPIVOT (is_gap FOR column_name IN (COLUMNS(* EXCLUDE (row_id, extraction_timestamp))))
    UNION ALL
    SELECT 'stock_entreprises_raw', * FROM register_gaps
    UNPIVOT (is_gap FOR column_name IN (COLUMNS(* EXCLUDE (row_id, extraction_timestamp))))
)
SELECT
    table_name,
    extraction_timestamp,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (is_gap) AS null_count,
    count(*) FILTER (is_gap AND gaps = 1) AS sole_null_count
FROM (SELECT *, sum(is_gap::INT) OVER (PARTITION BY table_name, row_id) AS gaps FROM cells)
GROUP BY ALL
