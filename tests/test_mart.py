"""Tests for the mart, whose results depend on the order of its transformations."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import create_map, lit, rand

from bilanlake.plans.cleaning import clean_register, clean_statements
from bilanlake.plans.mart import build_mart, mart_at
from bilanlake.plans.snapshots import UnknownSnapshot, find_snapshot, resolve_requests
from bilanlake.sources.datasets import read_register, read_statements
from tests.rows import (
    DECEMBER,
    MARCH,
    NOVEMBER,
    assert_same_table,
    company,
    register,
    statement,
    statements,
    values,
)


def build_test_mart(spark, *rows):
    return mart_at(statements(spark, *rows), register(spark, company()), DECEMBER)


def test_invalid_rows_are_filtered_before_deduplication(spark):
    raw_df = statements(
        spark, statement(at=NOVEMBER, revenue=1), statement(revenue=2, ebe=None)
    )
    assert values(clean_statements(raw_df), "chiffre_d_affaires") == [1]
    assert clean_statements(raw_df, DECEMBER).isEmpty()

    register_df = register(spark, company(at=NOVEMBER), company(activity="00.00Z"))
    assert values(clean_register(register_df), "extraction_timestamp") == [NOVEMBER]


def test_deduplication_breaks_ties_ascending_with_nan_high_and_nulls_last(spark):
    raw_df = statements(
        spark,
        statement(at=None, revenue=1),
        statement(revenue=20),
        statement(revenue=10, taux_d_endettement=math.nan),
        statement(revenue=10, taux_d_endettement=math.inf, confidentiality=None),
        statement(revenue=10, taux_d_endettement=math.inf, confidentiality="é"),
        statement(revenue=10, taux_d_endettement=math.inf, confidentiality="z"),
    )
    actual = values(
        clean_statements(raw_df),
        "chiffre_d_affaires",
        "taux_d_endettement",
        "confidentiality",
    )
    assert actual == [(10, math.inf, "z")]


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ({1999: 100, 2000: 150}, [(150, 100, 50.0)]),
        ({2022: -50, 2023: 100}, [(100, -50, -300.0)]),
        ({2018: 100, 2023: 200}, [(100, None, None), (200, 100, 100.0)]),
        ({2022: 0, 2023: 200}, [(0, None, None), (200, 0, None)]),
        ({2022: -(2**63), 2023: 2**63 - 1}, [(2**63 - 1, -(2**63), -200.0)]),
    ],
    ids=["before the period", "negative", "years apart", "from zero", "beyond 64 bits"],
)
def test_growth_is_computed_before_mart_filters(spark, revenues, expected):
    mart_df = build_test_mart(
        spark,
        *(
            statement(closing=year, revenue=revenue)
            for year, revenue in revenues.items()
        )
    )
    growth = values(
        mart_df, "chiffre_d_affaires", "chiffre_d_affaires_n1", "taux_croissance_ca"
    )
    assert growth == expected


def test_period_is_inclusive_and_configurable(spark):
    dates = [date(1999, 12, 31), date(2000, 1, 1), date(2025, 12, 31), date(2026, 1, 1)]
    statements_df = clean_statements(
        statements(spark, *(statement(closing=day) for day in dates))
    )
    register_df = clean_register(register(spark, company()))
    assert (
        values(build_mart(statements_df, register_df), "date_cloture_exercice")
        == dates[1:3]
    )
    custom_period_df = build_mart(statements_df, register_df, period=dates[2:])
    assert values(custom_period_df, "date_cloture_exercice") == dates[2:]


def test_new_statement_columns_propagate_to_mart(spark):
    assert len(build_test_mart(spark, statement()).columns) == 61
    raw_df = statements(spark, statement()).withColumns(
        {"note.free text": lit("x"), "tags": create_map(lit("a"), lit(1))}
    )
    row = mart_at(raw_df, register(spark, company()), DECEMBER).first()
    assert (len(row), row["note.free text"], row.tags) == (63, "x", {"a": 1})


@pytest.mark.parametrize("snapshot", [MARCH, None])
def test_mart_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, awkward_dir, snapshot
):
    tables = [read_statements(spark, awkward_dir), read_register(spark, awkward_dir)]
    shuffled = [df.union(df).orderBy(rand(1)).repartition(7) for df in tables]
    assert_same_table(
        mart_at(*shuffled, snapshot).toArrow(), mart_at(*tables, snapshot).toArrow()
    )


@pytest.mark.parametrize("through", ["chiffre_d_affaires", "resultat_net", "marge_ebe"])
def test_column_pruning_preserves_deduplication_result(spark, awkward_dir, through):
    raw_df = read_statements(spark, awkward_dir)
    pruned_df = clean_statements(raw_df, through=through)
    assert_same_table(
        pruned_df.toArrow(),
        clean_statements(raw_df).select(pruned_df.columns).toArrow(),
    )


def test_snapshot_requests_match_exactly_or_fall_back_to_latest(spark):
    raw_df = statements(
        spark, statement(at=NOVEMBER), statement(at=DECEMBER), statement(at=None)
    )
    requests = {
        "2025-11-03T09:15:00": (True, NOVEMBER),
        "2025-11-03T09:15:00Z": (True, NOVEMBER),
        "2025-11-03T10:15:00+01:00": (True, NOVEMBER),
        "2025-11-03T09:15:00.5Z": (False, DECEMBER),
        "garbage": (False, DECEMBER),
        None: (False, DECEMBER),
    }
    assert [
        row[2:] for row in values(resolve_requests(raw_df, list(requests)))
    ] == list(requests.values())


def test_unknown_snapshot_warns_or_raises_in_strict_mode(spark, caplog):
    raw_df = statements(spark, statement())
    assert find_snapshot(raw_df, "2020-01-01") == DECEMBER
    assert "is not loaded" in caplog.text
    with pytest.raises(UnknownSnapshot):
        find_snapshot(raw_df, "2020-01-01", strict=True)
    assert find_snapshot(statements(spark, statement(at=None)), "2020-01-01") is None
