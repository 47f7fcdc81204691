"""Column names and schemas for the two published datasets and their derived columns.

Columns keep the publishers' names (in French, lower-cased) because dashboards depend on them.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATEMENTS_SOURCE = "ratios_inpi"
REGISTER_SOURCE = "stock_entreprises"
SOURCES = (STATEMENTS_SOURCE, REGISTER_SOURCE)

SIREN = "siren"
CLOSING_DATE = "date_cloture_exercice"
STATEMENT_KEY = (SIREN, CLOSING_DATE)
RECORD_KEYS = {STATEMENTS_SOURCE: STATEMENT_KEY, REGISTER_SOURCE: (SIREN,)}

REVENUE = "chiffre_d_affaires"
NET_INCOME = "resultat_net"
DEBT = "taux_d_endettement"
LIQUIDITY = "ratio_de_liquidite"
EQUITY = "autonomie_financiere"
SELF_FINANCING = "caf_sur_ca"
REPAYMENT_YEARS = "capacite_de_remboursement"
OPERATING_MARGIN = "marge_ebe"
WORKING_CAPITAL_DAYS = "poids_bfr_exploitation_sur_ca_jours"
STOCK_DAYS = "rotation_des_stocks_jours"
CUSTOMER_DAYS = "credit_clients_jours"
SUPPLIER_DAYS = "credit_fournisseurs_jours"
ACCOUNT_TYPE = "type_bilan"

# Statement metrics in column order, which is also the tie-break order between versions.
AMOUNTS = (REVENUE, "marge_brute", "ebe", "ebit", NET_INCOME)
RATIOS = (
    DEBT,
    LIQUIDITY,
    "ratio_de_vetuste",
    EQUITY,
    "poids_bfr_exploitation_sur_ca",
    "couverture_des_interets",
    SELF_FINANCING,
    REPAYMENT_YEARS,
    OPERATING_MARGIN,
    "resultat_courant_avant_impots_sur_ca",
    WORKING_CAPITAL_DAYS,
    STOCK_DAYS,
    CUSTOMER_DAYS,
    SUPPLIER_DAYS,
)
REQUIRED_IN_STATEMENTS = (*STATEMENT_KEY, *AMOUNTS, *RATIOS, ACCOUNT_TYPE)

SURNAME = "nomunitelegale"
SEX = "sexeunitelegale"
SIZE_CODE = "categorieentreprise"
STATE_CODE = "etatadministratifunitelegale"
LEGAL_CODE = "categoriejuridiqueunitelegale"
ACTIVITY_CODE = "activiteprincipaleunitelegale"
NOMENCLATURE = "nomenclatureactiviteprincipaleunitelegale"
SOCIAL_ECONOMY_CODE = "economiesocialesolidaireunitelegale"
HEADCOUNT_CODE = "trancheeffectifsunitelegale"
REQUIRED_IN_REGISTER = (
    SIREN,
    SIZE_CODE,
    STATE_CODE,
    LEGAL_CODE,
    ACTIVITY_CODE,
    NOMENCLATURE,
    SOCIAL_ECONOMY_CODE,
    HEADCOUNT_CODE,
)

SNAPSHOT = "extraction_timestamp"
SNAPSHOT_DAY = "extraction_date"
LINEAGE = (SNAPSHOT, SNAPSHOT_DAY)

LEGAL_FORM = "categoriejuridique"
SECTOR = "secteur_activite"
HEADCOUNT = "categorie_effectif"
SIZE = "categorie_entreprise"
SOCIAL_ECONOMY = "ess_recodee"
STATE = "etat_administratif"
LABELS = (LEGAL_FORM, SECTOR, HEADCOUNT, SIZE, SOCIAL_ECONOMY, STATE)

CASH_CYCLE_DAYS = "cycle_conversion_tresorerie_jours"
SCORE = "score_risque_simple"
RISK_CLASS = "classe_risque_globale"
SIGNAL = "signal_risque"
PREVIOUS_REVENUE = "chiffre_d_affaires_n1"
PREVIOUS_NET_INCOME = "resultat_net_n1"
REVENUE_GROWTH = "taux_croissance_ca"
NET_INCOME_GROWTH = "taux_croissance_resultat_net"
GROWTH = (PREVIOUS_REVENUE, PREVIOUS_NET_INCOME, REVENUE_GROWTH, NET_INCOME_GROWTH)
YEAR = "closing_year"

STATEMENTS_SCHEMA = StructType(
    [
        StructField(SIREN, StringType()),
        StructField(CLOSING_DATE, DateType()),
        *(StructField(name, LongType()) for name in AMOUNTS),
        *(StructField(name, DoubleType()) for name in RATIOS),
        StructField(ACCOUNT_TYPE, StringType()),
        StructField("confidentiality", StringType()),
    ]
)

REGISTER_SCHEMA = StructType(
    [
        StructField(SIREN, StringType()),
        StructField(SURNAME, StringType()),
        StructField(SIZE_CODE, StringType()),
        StructField(SEX, StringType()),
        StructField(STATE_CODE, StringType()),
        StructField(LEGAL_CODE, LongType()),
        StructField(ACTIVITY_CODE, StringType()),
        StructField(NOMENCLATURE, StringType()),
        StructField(SOCIAL_ECONOMY_CODE, StringType()),
        StructField(HEADCOUNT_CODE, StringType()),
        StructField("denominationunitelegale", StringType()),
        StructField("datecreationunitelegale", DateType()),
    ]
)

LINEAGE_SCHEMA = StructType(
    [StructField(SNAPSHOT, TimestampType()), StructField(SNAPSHOT_DAY, DateType())]
)


def source_schema(source: str) -> StructType:
    """Return a source's declared schema, or an empty schema for a storage-only source."""
    schemas = {STATEMENTS_SOURCE: STATEMENTS_SCHEMA, REGISTER_SOURCE: REGISTER_SCHEMA}
    return schemas.get(source, StructType())


def required_columns(source: str) -> tuple[str, ...]:
    """Return the source columns required to build the mart."""
    required = {
        STATEMENTS_SOURCE: REQUIRED_IN_STATEMENTS,
        REGISTER_SOURCE: REQUIRED_IN_REGISTER,
    }
    return tuple(required.get(source, ()))


def history_schema(source: str) -> StructType:
    """Return a source's declared schema with the lineage columns appended."""
    return StructType([*source_schema(source), *LINEAGE_SCHEMA])


def history_table_name(source: str) -> str:
    """Return the name of the table that stores every loaded snapshot of a source."""
    return f"{source}_raw"


def clean_table_name(source: str) -> str:
    """Return the name of the table that stores a source's cleaned rows."""
    return f"{source}_clean"
