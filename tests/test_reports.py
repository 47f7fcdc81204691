"""Test reports on datasets small enough to verify by hand."""

import re
from datetime import date
from pathlib import Path

import pytest

from bilanlake.analytics.dashboard import compute_chart_metrics
from bilanlake.analytics.sectors import compute_revenue_bridge, measure_concentration
from bilanlake.analytics.trajectories import find_loss_streaks, compute_rolling_metrics
from bilanlake.audit.coverage import suggest_siren_repairs
from bilanlake.audit.loads import assess_snapshots, snapshot_health
from bilanlake.audit.timelines import build_label_history
from bilanlake.jobs import find_jobs
from bilanlake.models.outlook import project_critical_risk
from bilanlake.plans.mart import mart_at
from tests.rows import (
    DECEMBER,
    MARCH,
    NOVEMBER,
    company,
    register,
    statement,
    statements,
    values,
)

CRITICAL = {
    "taux_d_endettement": 200,
    "autonomie_financiere": 5,
    "ratio_de_liquidite": 0.5,
    "capacite_de_remboursement": 9,
}


def build_test_mart(spark, *rows):
    companies_df = register(spark, *(company(row["siren"]) for row in rows))
    return mart_at(statements(spark, *rows), companies_df, DECEMBER)


def test_concentration_handles_ties_at_top4_cutoff(spark):
    revenues = [40, 20, 10, 10, 10, 10, 0]
    mart_df = build_test_mart(
        spark,
        *(statement(str(n), revenue=revenue) for n, revenue in enumerate(revenues))
    )
    gini = sum(abs(a - b) for a in revenues for b in revenues) / 2 / 100 / 7
    (metrics,) = values(measure_concentration(mart_df), "hhi", "top4_share", "gini")
    assert metrics == pytest.approx((0.24, 0.8, gini))


def test_revenue_bridge_treats_missing_year_as_exit_and_reentry(spark):
    revenues = {2020: 10, 2022: 30, 2023: 25}
    mart_df = build_test_mart(
        spark, *(statement(closing=year, revenue=n) for year, n in revenues.items())
    )
    assert [row[1:] for row in values(compute_revenue_bridge(mart_df))] == [
        (2020, 0, 10, 0, 0, 0, 10),
        (2021, 10, 0, 10, 0, 0, 0),
        (2022, 0, 30, 0, 0, 0, 30),
        (2023, 30, 0, 0, 0, 5, 25),
    ]


def test_missing_or_break_even_year_ends_loss_streak(spark):
    net_income = {2015: -1, 2016: -2, 2018: -3, 2019: -4, 2020: 0, 2021: -5}
    mart_df = build_test_mart(
        spark,
        *(statement(closing=year, resultat_net=n) for year, n in net_income.items())
    )
    streaks = values(
        find_loss_streaks(mart_df), "first_year", "last_year", "total_loss", "recovered"
    )
    assert streaks == [(2015, 2016, -3, False), (2018, 2019, -7, True)]


def test_rolling_metrics_exclude_later_closing_dates_in_same_year(spark):
    revenues = {2020: 1000, 2021: 10, date(2023, 6, 30): 20, 2023: 60}
    mart_df = build_test_mart(
        spark,
        *(statement(closing=closing, revenue=n) for closing, n in revenues.items())
    )
    assert [row[3] for row in values(compute_rolling_metrics(mart_df))] == [
        1000,
        505,
        15,
        30,
    ]


def test_risk_projection_counts_critical_transition_despite_recovery(spark):
    stable = [statement("steady", year) for year in (2021, 2022)]
    recovered = [
        statement("shaken", 2021),
        statement("shaken", 2022, **CRITICAL),
        statement("shaken"),
    ]
    outlook_df = project_critical_risk(
        build_test_mart(spark, *stable, *recovered), years=3
    )
    assert values(outlook_df.filter("start_score = 0"), "probability") == [
        0.5,
        0.75,
        0.875,
    ]
    assert set(values(outlook_df.filter("start_score > 0"), "probability")) == {0}


def test_chart_metrics_count_distinct_companies_per_group(spark):
    recovered = [
        statement("shaken", 2021),
        statement("shaken", 2022, **CRITICAL),
        statement("shaken"),
    ]
    same_year = [statement("twice", date(2023, 6, 30)), statement("twice")]
    charts = {
        "all": (),
        "signals": ("signal_risque",),
        "years": ("closing_year", "signal_risque"),
    }
    metrics_df = compute_chart_metrics(
        build_test_mart(spark, *recovered, *same_year), charts
    )
    assert [row[:5] for row in values(metrics_df)] == [
        ("all", None, None, 5, 2),
        ("signals", "Critique", None, 1, 1),
        ("signals", "OK", None, 4, 2),
        ("years", "2021", "OK", 1, 1),
        ("years", "2022", "Critique", 1, 1),
        ("years", "2023", "OK", 3, 2),
    ]


def test_chart_company_counts_handle_repartitioning_duplicates_and_nulls(spark):
    mart_df = build_test_mart(
        spark, *(statement(siren, year) for siren in "abc" for year in (2022, 2023))
    )
    repartitioned_df = mart_df.union(mart_df).replace("c", None, "siren").repartition(5)
    metrics_df = compute_chart_metrics(
        repartitioned_df, {"previous": ("taux_croissance_ca",)}
    )
    counts = values(metrics_df, "category", "statement_count", "company_count")
    assert counts == [("0.0", 6, 2), (None, 6, 2)]


def test_reverted_label_starts_new_period(spark):
    states = {NOVEMBER: "A", DECEMBER: "C", MARCH: "A"}
    rows = [
        company(at=ts, etatadministratifunitelegale=state)
        for ts, state in states.items()
    ]
    periods_df = build_label_history(register(spark, *rows, *rows))
    assert values(periods_df, "valid_from", "valid_to", "etat_administratif") == [
        (NOVEMBER, DECEMBER, "ACTIF"),
        (DECEMBER, MARCH, "CESSÉ"),
        (MARCH, None, "ACTIF"),
    ]


def test_label_history_handles_code_changes_ties_duplicates_and_nulls(spark):
    # The SIRENs and the surname are synthetic test data.
    rows = [
        company("recoded", NOVEMBER, "47.11B", trancheeffectifsunitelegale="11"),
        company("recoded", DECEMBER, None),
        company("recoded", MARCH, "55.10Z", trancheeffectifsunitelegale="12"),
        company("tied", NOVEMBER),
        company("tied", DECEMBER),
        company(
            "tied", DECEMBER, nomunitelegale="EXEMPLE", etatadministratifunitelegale="C"
        ),
        company("tied", None),
        company("", MARCH, etatadministratifunitelegale="a"),
        company("unassigned", MARCH, "00.00Z"),
        company(None),
    ]
    periods_df = build_label_history(register(spark, *rows, *rows).repartition(5))
    columns = (
        "siren",
        "version_no",
        "valid_from",
        "valid_to",
        "snapshot_count",
        "etat_administratif",
    )
    assert values(periods_df, *columns) == [
        ("", 1, MARCH, None, 1, "a"),
        ("recoded", 1, NOVEMBER, None, 2, "ACTIF"),
        ("tied", 1, NOVEMBER, DECEMBER, 1, "ACTIF"),
        ("tied", 2, DECEMBER, None, 1, "CESSÉ"),
    ]
    assert build_label_history(register(spark)).isEmpty()


def test_snapshot_health_flags_bad_loads(spark):
    sirens = {NOVEMBER: "abcde", DECEMBER: "ab", MARCH: "abcdabcd"}
    histories = {
        "ratios_inpi": statements(
            spark, *(statement(s, at=ts) for ts in sirens for s in sirens[ts])
        ),
        "stock_entreprises": register(spark, company(at=NOVEMBER), company(at=MARCH)),
    }
    health_df = (
        assess_snapshots(histories).filter("source = 'ratios_inpi'").drop("source")
    )
    assert values(health_df) == [
        (NOVEMBER, 5, 5, pytest.approx(1.349, abs=0.001), False, False, False),
        (DECEMBER, 2, 2, 0.4, True, False, True),
        (MARCH, 8, 4, 0.8, False, True, False),
    ]


def test_truncated_first_snapshot_is_flagged_but_normal_growth_is_not(spark):
    def get_truncation_flags(sizes):
        rows = (
            statement(str(n), at=ts) for ts, size in sizes.items() for n in range(size)
        )
        health_df = assess_snapshots({"ratios_inpi": statements(spark, *rows)})
        return [
            flag for _, flag in values(health_df, "extraction_timestamp", "cut_short")
        ]

    assert get_truncation_flags({NOVEMBER: 2, DECEMBER: 3, MARCH: 10}) == [
        True,
        True,
        False,
    ]
    assert get_truncation_flags({MARCH.replace(year=2023): 6, MARCH: 10}) == [
        False,
        False,
    ]


def test_sample_has_five_complete_statement_snapshots(spark, large_sample_dir):
    health_df = snapshot_health(spark, large_sample_dir)
    assert health_df.filter("source = 'ratios_inpi' AND NOT cut_short").count() == 5


def test_suggests_repairs_for_malformed_sirens(spark):
    statements_df = statements(
        spark, *map(statement, ["000000001", "1", "000 000 002", "", "0000000001"])
    )
    assert values(suggest_siren_repairs(statements_df, register(spark, company()))) == [
        ("", 1, None, False),
        ("000 000 002", 1, "000000002", False),
        ("0000000001", 1, None, False),
        ("1", 1, "000000001", True),
    ]


def test_every_job_is_documented():
    catalogue = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == sorted(
        find_jobs()
    )
