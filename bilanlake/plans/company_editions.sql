-- The winning valid entry of each company, in each edition.
-- uses: editions, labelled_rows
SELECT
    edition, siren, nomunitelegale, categoriejuridique, sexeunitelegale, secteur_activite,
    categorie_effectif, categorie_entreprise, ess_recodee, etat_administratif,
    extraction_timestamp, extraction_date
FROM editions
JOIN labelled_rows
    ON (pinned_at IS NULL OR pinned_at = extraction_timestamp) AND (new_register OR NOT is_pending)
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY edition, siren
    ORDER BY
        extraction_timestamp DESC NULLS LAST, nomunitelegale, categorieentreprise, sexeunitelegale,
        etatadministratifunitelegale, categoriejuridiqueunitelegale, activiteprincipaleunitelegale,
        nomenclatureactiviteprincipaleunitelegale, economiesocialesolidaireunitelegale,
        trancheeffectifsunitelegale, extraction_date
)
