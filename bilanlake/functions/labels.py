"""Map register codes to human-readable labels.

The mappings are compiled into the query plan as expressions, which avoids a lookup join.
"""

from collections.abc import Mapping, Sequence
from functools import cache
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

from bilanlake.schemas import (
    ACTIVITY_CODE,
    HEADCOUNT,
    HEADCOUNT_CODE,
    LEGAL_CODE,
    LEGAL_FORM,
    SECTOR,
    SIZE,
    SIZE_CODE,
    SOCIAL_ECONOMY,
    SOCIAL_ECONOMY_CODE,
    STATE,
    STATE_CODE,
)

CodeList = Mapping[str | tuple[str, ...], str]

ACTIVE = "ACTIF"
CEASED = "CESSÉ"

# First digit of the legal category.
LEGAL_FORMS: CodeList = {
    "0": "Organisme de placement collectif en valeurs mobilières sans personnalité morale",
    "1": "Entrepreneur individuel",
    "2": "Groupement de droit privé non doté de la personnalité morale",
    "3": "Personne morale de droit étranger",
    "4": "Personne morale de droit public soumise au droit commercial",
    "5": "Société commerciale",
    "6": "Autre personne morale immatriculée au RCS",
    "7": "Personne morale et organisme soumis au droit administratif",
    "8": "Organisme privé spécialisé",
    "9": "Groupement de droit privé",
}

# Broad sectors, as inclusive ranges of the two-digit activity division.
SECTOR_DIVISIONS: Mapping[str, Sequence[tuple[int, int]]] = {
    "Secteur primaire_Ressources naturelles": [(1, 3), (5, 9)],
    "Industrie, énergie & environnement": [(10, 33), (35, 39)],
    "Bâtiment & infrastructures": [(41, 43)],
    "Commerce, transport & tourisme": [(45, 47), (49, 53), (55, 56)],
    "Économie de la connaissance, finance & immobilier": [(58, 66), (68, 75)],
    "Services publics, sociaux & à la population": [(77, 82), (84, 88), (90, 96)],
    "Économie domestique & extraterritoriale": [(97, 99)],
}
UNKNOWN_SECTOR = "Non classé"
UNASSIGNED_DIVISION = "00"

# Headcount bands.
HEADCOUNTS: CodeList = {
    "00": "Sans salarié",
    ("01", "02", "03"): "1 à 9 salariés",
    ("11", "12"): "10 à 49 salariés",
    ("21", "22"): "50 à 199 salariés",
    ("31", "32"): "200 à 499 salariés",
    ("41", "42"): "500 à 1999 salariés",
    ("51", "52", "53"): "2000 salariés et plus",
}
UNKNOWN_HEADCOUNT = "Non renseigné"

# Size category, social-economy status and administrative state.
SIZES: CodeList = {
    "PME": "Petites et Moyennes Entreprises",
    "ETI": "Entreprises de Taille Intermédiaire",
    "GE": "Grandes Entreprises",
}
SOCIAL_ECONOMY_STATUSES: CodeList = {"N": "NON", "O": "OUI"}
STATES: CodeList = {"A": ACTIVE, "C": CEASED}


def recode(code: Column, mapping: CodeList, otherwise: Column | str) -> Column:
    """Map a code to its label by exact match. Each mapping key is a code or a tuple of codes."""
    case_expr = None
    for codes, label in mapping.items():
        matches = code == codes if isinstance(codes, str) else code.isin(*codes)
        case_expr = (
            when(matches, label)
            if case_expr is None
            else case_expr.when(matches, label)
        )
    return case_expr.otherwise(otherwise)


def legal_form(legal_code: Column) -> Column:
    """Map a numeric or string legal category to its legal form; unmapped codes pass through."""
    code = legal_code.cast("string")
    return recode(substring(code, 1, 1), LEGAL_FORMS, otherwise=code)


def sector(activity_code: Column) -> Column:
    """Map an activity code such as ``47.11B`` to its broad sector, regardless of nomenclature."""
    sector_by_divisions = {
        tuple(
            f"{division:02d}"
            for start, end in ranges
            for division in range(start, end + 1)
        ): label
        for label, ranges in SECTOR_DIVISIONS.items()
    }
    return recode(
        substring(activity_code, 1, 2), sector_by_divisions, otherwise=UNKNOWN_SECTOR
    )


def has_assigned_activity(activity_code: Column) -> Column:
    """Return false for the placeholder code of companies whose activity is not yet known."""
    return ~activity_code.startswith(UNASSIGNED_DIVISION)


@cache
def company_labels() -> Mapping[str, Column]:
    """Return the six label expressions for a raw register row, keyed by output column."""
    size, status, state = map(col, (SIZE_CODE, SOCIAL_ECONOMY_CODE, STATE_CODE))
    return MappingProxyType(
        {
            LEGAL_FORM: legal_form(col(LEGAL_CODE)),
            SECTOR: sector(col(ACTIVITY_CODE)),
            HEADCOUNT: recode(
                col(HEADCOUNT_CODE), HEADCOUNTS, otherwise=UNKNOWN_HEADCOUNT
            ),
            SIZE: recode(size, SIZES, otherwise=size),
            SOCIAL_ECONOMY: recode(status, SOCIAL_ECONOMY_STATUSES, otherwise=status),
            STATE: recode(state, STATES, otherwise=state),
        }
    )
