"""Tests for financial rule thresholds and register code mappings, using hand-computed values."""

import math

import pytest
from pyspark.sql.functions import format_string, lit

from bilanlake.functions.labels import legal_form, sector
from bilanlake.plans.cleaning import clean_register
from bilanlake.plans.enrichment import with_indicators
from tests.rows import company, register, statement, statements, values

NAN, INF = math.nan, math.inf
WORKING_CAPITAL_DAYS = "poids_bfr_exploitation_sur_ca_jours"
PAYMENT_TERM_CASES = {
    "COURT": [-1, 30],
    "NORMAL": [30.1, 60],
    "LONG": [60.1, NAN],
    "NON CLASSE": [None],
}

# Each entry is (output column, input column, {expected output: input values}).
RULES = [
    (
        "classe_marge_ebe",
        "marge_ebe",
        {
            "<0%": [-INF, -0.1],
            "0–5%": [-0.0, 0, 4.9],
            "5–10%": [5, 9.9],
            "10–15%": [10, 14.9],
            "15–20%": [15, 19.9],
            ">20%": [20, INF, NAN, None],
        },
    ),
    (
        "classe_caf_sur_ca",
        "caf_sur_ca",
        {
            "<2%": [1.9],
            "2–4%": [2, 3.9],
            "4–6%": [4, 5.9],
            "6–8%": [6, 7.9],
            ">8%": [8, NAN],
            "NON CLASSE": [None],
        },
    ),
    (
        "zone_liquidite",
        "ratio_de_liquidite",
        {
            "RISQUE": [0.99],
            "VIGILANCE": [1, 1.49],
            "CONFORTABLE": [1.5, NAN],
            "NON CLASSE": [None],
        },
    ),
    (
        "zone_capacite_remboursement",
        "capacite_de_remboursement",
        {
            "CONFORTABLE": [-1, 3],
            "VIGILANCE": [3.1, 5],
            "RISQUE": [5.1, NAN],
            "NON CLASSE": [None],
        },
    ),
    (
        "zone_bfr_jours",
        WORKING_CAPITAL_DAYS,
        {
            "BFR NÉGATIF (RESSOURCE)": [-0.1],
            "MODÉRÉ": [0, 30],
            "ÉLEVÉ": [30.1, 60],
            "TRÈS ÉLEVÉ": [60.1, NAN],
            "NON CLASSE": [None],
        },
    ),
    (
        "classe_bfr_jours",
        WORKING_CAPITAL_DAYS,
        {
            "<-10 j": [-10.1],
            "-10–0 j": [-10, -0.1],
            "0–20 j": [0, 19.9],
            "20–40 j": [20, 39.9],
            ">40 j": [40, NAN, None],
        },
    ),
    (
        "zone_rotation_stocks",
        "rotation_des_stocks_jours",
        {
            "RAPIDE": [30],
            "NORMAL": [30.1, 60],
            "LENT": [60.1, NAN],
            "NON CLASSE": [None],
        },
    ),
    ("zone_credit_clients", "credit_clients_jours", PAYMENT_TERM_CASES),
    ("zone_credit_fournisseurs", "credit_fournisseurs_jours", PAYMENT_TERM_CASES),
    (
        "zone_solvabilite",
        "taux_d_endettement",
        {
            "SAIN": [-10, 80],
            "VIGILANCE": [81, 150],
            "RISQUE ÉLEVÉ": [151, NAN],
            "NON CLASSE": [None],
        },
    ),
    (
        "zone_solvabilite",
        "autonomie_financiere",
        {
            "SAIN": [25, INF],
            "VIGILANCE": [15, 24],
            "RISQUE ÉLEVÉ": [14, NAN],
            "NON CLASSE": [None],
        },
    ),
    (
        "alerte_endettement_flag",
        "taux_d_endettement",
        {True: [80.1, INF], False: [80, NAN, None]},
    ),
    (
        "alerte_autonomie_flag",
        "autonomie_financiere",
        {True: [19.9], False: [20, NAN, None]},
    ),
    (
        "alerte_liquidite_flag",
        "ratio_de_liquidite",
        {True: [0.99], False: [1, NAN, None]},
    ),
    (
        "alerte_remboursement_flag",
        "capacite_de_remboursement",
        {True: [5.1], False: [5, NAN, None]},
    ),
    ("alerte_bfr", WORKING_CAPITAL_DAYS, {True: [60.1], False: [60, NAN, None]}),
    (
        "score_risque_simple",
        "taux_d_endettement",
        {20: [150.1, INF], 0: [150, NAN, None]},
    ),
    (
        "score_risque_simple",
        "autonomie_financiere",
        {20: [14.9, -INF], 0: [15, NAN, None]},
    ),
    ("score_risque_simple", "ratio_de_liquidite", {20: [0.99], 0: [1, NAN, None]}),
    (
        "score_risque_simple",
        "capacite_de_remboursement",
        {20: [5.1], 0: [5, NAN, None]},
    ),
    ("score_risque_simple", WORKING_CAPITAL_DAYS, {20: [60.1], 0: [60, NAN, None]}),
]


@pytest.mark.parametrize(("output", "measure", "cases"), RULES)
def test_indicator_thresholds(spark, output, measure, cases):
    inputs = [
        (expected, value) for expected, examples in cases.items() for value in examples
    ]
    rows = [statement(str(expected), **{measure: value}) for expected, value in inputs]
    enriched_df = with_indicators(statements(spark, *rows))
    for expected, value, actual in values(enriched_df, "siren", measure, output):
        assert str(actual) == expected, value


def test_risk_class_and_signal_use_different_score_thresholds(spark):
    breaches = [
        ("taux_d_endettement", 200),
        ("autonomie_financiere", 5),
        ("ratio_de_liquidite", 0.5),
        ("capacite_de_remboursement", 9),
        (WORKING_CAPITAL_DAYS, 90),
    ]
    df = with_indicators(
        statements(spark, *(statement(**dict(breaches[:n])) for n in range(6)))
    )
    assert values(
        df, "score_risque_simple", "classe_risque_globale", "signal_risque"
    ) == [
        (0, "FAIBLE", "OK"),
        (20, "FAIBLE", "OK"),
        (40, "MOYEN", "OK"),
        (60, "ÉLEVÉ", "Vigilance"),
        (80, "ÉLEVÉ", "Critique"),
        (100, "ÉLEVÉ", "Critique"),
    ]


def test_early_warnings_and_losses_do_not_affect_risk_score(spark):
    warning_statement = statement(
        taux_d_endettement=100, autonomie_financiere=18, resultat_net=-1
    )
    row = with_indicators(statements(spark, warning_statement)).first()
    assert row.alerte_solvabilite and row.alerte_resultat_net_negatif
    assert (row.zone_solvabilite, row.score_risque_simple) == ("VIGILANCE", 0)


def test_margins_are_fractions_and_null_without_revenue(spark):
    df = statements(spark, statement(revenue=200, marge_brute=50), statement(revenue=0))
    margins = values(with_indicators(df), "marge_brute_sur_ca", "resultat_net_sur_ca")
    assert margins == [(0.25, 0.5), (None, None)]


def test_unmapped_naf_divisions_are_unclassified(spark):
    activities_df = spark.range(100).select(
        "id", sector(format_string("%02d.10Z", "id")).alias("sector")
    )
    unmapped_divisions = values(activities_df.filter("sector = 'Non classé'"), "id")
    assert unmapped_divisions == [0, 4, 34, 40, 44, 48, 54, 57, 67, 76, 83, 89]
    assert values(activities_df.groupBy("sector").count(), "count") == [
        3,
        3,
        8,
        10,
        12,
        17,
        18,
        29,
    ]


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        (5499, "Société commerciale"),
        ("1000", "Entrepreneur individuel"),
        (-1, "-1"),
        (None, None),
    ],
)
def test_legal_form_accepts_numeric_and_string_codes(spark, code, expected):
    assert spark.range(1).select(legal_form(lit(code))).first()[0] == expected


def test_code_mapping_requires_exact_match(spark):
    register_df = register(
        spark,
        company("1", categorieentreprise="GE", etatadministratifunitelegale="C"),
        company("2", categorieentreprise="pme", trancheeffectifsunitelegale="11 "),
    )
    labels = values(
        clean_register(register_df),
        "categorie_entreprise",
        "etat_administratif",
        "categorie_effectif",
    )
    assert labels == [
        ("Grandes Entreprises", "CESSÉ", "10 à 49 salariés"),
        ("pme", "ACTIF", "Non renseigné"),
    ]
