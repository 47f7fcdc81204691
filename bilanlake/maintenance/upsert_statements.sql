-- uses: figure_editions
WITH sides AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY siren, date_cloture_exercice) AS holders,
        count(*) OVER (
            PARTITION BY row(*COLUMNS(* EXCLUDE (edition, extraction_timestamp, extraction_date)))
        ) AS agreeing
    FROM figure_editions
    WHERE edition = 'latest'
        OR edition = 'refreshed' AND extraction_timestamp = TIMESTAMPTZ '2026-10-01 02:00:00+00'
)
SELECT
    * EXCLUDE (edition, holders, agreeing),
    CASE
        WHEN holders = 1 THEN if(edition = 'latest', 'kept', 'inserted')
        WHEN agreeing = 2 THEN if(edition = 'latest', 'unchanged', NULL)
        ELSE if(edition = 'latest', NULL, 'updated')
    END AS outcome
FROM sides
WHERE outcome IS NOT NULL
