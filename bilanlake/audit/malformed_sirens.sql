-- uses: clean_ratios, clean_companies
SELECT
    siren,
    statement_count,
    repaired_siren,
    coalesce(repaired_siren IN (SELECT siren FROM clean_companies), false) AS registered
FROM (
    SELECT
        siren,
        count(*) AS statement_count,
        translate(siren, ' .-' || chr(9) || chr(160), '') AS digits,
        if(digits SIMILAR TO '[0-9]{1,9}', lpad(digits, 9, '0'), NULL) AS repaired_siren
    FROM clean_ratios
    WHERE siren NOT SIMILAR TO '[0-9]{9}'
    GROUP BY siren
)
