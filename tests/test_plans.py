"""Test physical plans with auto-broadcast disabled to simulate tables too large to broadcast."""

import re

import pytest

from bilanlake.jobs import find_jobs
from bilanlake.schemas import LABELS

JOBS = find_jobs()
MART_SHUFFLES = 3


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)

    def explain(job_name):
        JOBS[job_name](session, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


def test_mart_pushes_down_filters_and_deduplicates_before_shuffling(plan_of):
    plan = plan_of("full_mart")
    assert plan.count("EqualTo(extraction_timestamp") == 2
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan
            )
        )
        == 2
    )
    assert re.search(
        r"Exchange hashpartitioning\(siren#\d+, date_cloture_exercice", plan
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("risk_score", 0),
        ("sector_labels", 0),
        ("file_catalog", 0),
        ("clean_ratios", 1),
        ("clean_companies", 1),
        ("ratios_snapshot_diff", 2),
        ("full_mart", MART_SHUFFLES),
        ("company_mart_all_history", MART_SHUFFLES),
        ("critical_companies", MART_SHUFFLES),
        ("company_profiles", MART_SHUFFLES),
        ("loss_streaks", MART_SHUFFLES),
        ("rolling_company_kpis", MART_SHUFFLES),
        ("sector_year_kpis", MART_SHUFFLES + 1),
        ("alert_rates", MART_SHUFFLES + 1),
        ("dashboard_charts", MART_SHUFFLES + 1),
        ("critical_risk_outlook", MART_SHUFFLES + 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_charts_avoid_per_company_aggregation_and_extra_sorts(plan_of):
    plan = plan_of("dashboard_charts")
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", re.sub(r"#\d+", "", plan))
    assert set(grouping_keys) == {"chart, category, series"}
    assert plan.count("Sort [") == plan_of("full_mart").count("Sort [")


def test_label_history_avoids_shuffling_or_sorting_labels_and_duplicates(plan_of):
    plan = plan_of("register_change_history")
    last_sort_subplan = plan[plan.index("Sort [") :]
    assert plan.count("Exchange") == last_sort_subplan.count("Exchange") == 2
    assert not [label for label in LABELS if f"{label}#" in last_sort_subplan]
    assert re.search(
        r"Exchange.*extraction_timestamp.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize("partitions", [3, 11])
def test_label_history_uses_configured_shuffle_partitions(
    spark, awkward_dir, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    periods_df = JOBS["register_change_history"](session, awkward_dir)
    assert periods_df.rdd.getNumPartitions() == partitions


def test_scans_prune_unused_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of("solvency_kpis"))
    assert len(read_schema.split(",")) == 5
    assert "denominationunitelegale" not in plan_of("full_mart")
    assert "confidentiality" not in plan_of("sector_year_kpis")
