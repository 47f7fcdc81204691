-- Every raw register row and every row of the pending delivery, with its labels and its validity.
-- uses: code_lists, sector_divisions
SELECT
    *,
    list_count([
        siren, categorieentreprise, etatadministratifunitelegale,
        categoriejuridiqueunitelegale::VARCHAR, activiteprincipaleunitelegale,
        nomenclatureactiviteprincipaleunitelegale, economiesocialesolidaireunitelegale,
        trancheeffectifsunitelegale
    ]) = 8 AS is_complete,
    is_complete AND activiteprincipaleunitelegale NOT LIKE '00%' AS is_valid,
    coalesce(
        (
            SELECT label FROM code_lists
            WHERE list = 'legal form' AND code = left(categoriejuridiqueunitelegale::VARCHAR, 1)
        ),
        categoriejuridiqueunitelegale::VARCHAR
    ) AS categoriejuridique,
    coalesce(
        (SELECT sector FROM sector_divisions WHERE division = activiteprincipaleunitelegale[:2]),
        'Non classé'
    ) AS secteur_activite,
    coalesce(
        (SELECT label FROM code_lists WHERE (list, code) = ('headcount', trancheeffectifsunitelegale)),
        'Non renseigné'
    ) AS categorie_effectif,
    coalesce(
        (SELECT label FROM code_lists WHERE (list, code) = ('size', categorieentreprise)),
        categorieentreprise
    ) AS categorie_entreprise,
    coalesce(
        (
            SELECT label FROM code_lists
            WHERE (list, code) = ('social economy', economiesocialesolidaireunitelegale)
        ),
        economiesocialesolidaireunitelegale
    ) AS ess_recodee,
    coalesce(
        (SELECT label FROM code_lists WHERE (list, code) = ('state', etatadministratifunitelegale)),
        etatadministratifunitelegale
    ) AS etat_administratif
FROM (
    SELECT *, false AS is_pending FROM stock_entreprises_raw
    UNION ALL BY NAME
    SELECT
        *,
        TIMESTAMPTZ '2026-10-01 02:00:00+00' AS extraction_timestamp,
        DATE '2026-10-01' AS extraction_date,
        true AS is_pending
    FROM stock_entreprises
)
