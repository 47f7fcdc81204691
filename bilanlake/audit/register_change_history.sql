-- uses: company_editions
WITH marked AS (
    SELECT
        *,
        [
            categoriejuridique, secteur_activite, categorie_effectif, categorie_entreprise,
            ess_recodee, etat_administratif
        ] AS labels,
        labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY siren ORDER BY extraction_timestamp)
            AS starts
    FROM company_editions
    WHERE edition LIKE 'at %'
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY siren ORDER BY extraction_timestamp) AS version
    FROM marked
)
SELECT
    siren,
    version::INT AS version_no,
    min(extraction_timestamp) AS valid_from,
    lead(min(extraction_timestamp)) OVER (PARTITION BY siren ORDER BY version) AS valid_to,
    count(*) AS snapshot_count,
    labels[1] AS categoriejuridique,
    labels[2] AS secteur_activite,
    labels[3] AS categorie_effectif,
    labels[4] AS categorie_entreprise,
    labels[5] AS ess_recodee,
    labels[6] AS etat_administratif
FROM numbered
GROUP BY siren, version, labels
