"""Test skew-resistant operators against brute force, with thresholds lowered to force splitting."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from bilanlake.operators import clipping, joins, ranking
from bilanlake.operators.clipping import clip_outliers
from bilanlake.operators.clustering import segment_points
from bilanlake.operators.columns import conform_to_schema, select_allowed_columns
from bilanlake.operators.histograms import approx_quantiles
from bilanlake.operators.lineage import fill_missing_lineage
from bilanlake.operators.neighbours import nearest_neighbours
from bilanlake.operators.regression import Trainer
from bilanlake.operators.versions import latest_per_key, superseded_per_key
from tests import brute_force
from tests.rows import (
    DECEMBER,
    MARCH,
    NOVEMBER,
    to_source_rows,
    frame,
    statement,
    statements,
    values,
)


def table(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    return frame(spark, (dict(zip(schema.names, row)) for row in rows), schema)


@pytest.mark.parametrize(
    ("rows_per_slice", "broadcast_rows"), [(10**5, 10**5), (25, 10**5), (25, 0)]
)
def test_ranks_are_exact_with_skewed_values_and_nulls(
    spark, monkeypatch, rows_per_slice, broadcast_rows
):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", rows_per_slice)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    rows = [
        (
            key,
            rng.choice(["hot", "hot", "hot", "cold", ""]),
            rng.choice(
                [0.0, -0.0, 0.0, None, -math.inf, rng.gauss(0, 9), rng.randint(0, 40)]
            ),
            rng.choice([2**62 + rng.randint(0, 9), rng.randint(-5, 500)]),
            rng.choice(["", "é", "😀", "～", "a'b\\", None, str(rng.random())]),
        )
        for key in range(900)
    ]
    source_df = table(spark, "key int, g string, x double, n bigint, t string", rows)
    results = ranking.with_ranks(
        source_df, ["x", "n", "t"], ["g"], row_key=["key"]
    ).collect()
    assert sorted(row.key for row in results) == list(range(900))
    for row in results:
        for index, column in enumerate("xnt", start=2):
            value = row[column]
            peers = [r[index] for r in rows if r[1] == row.g and r[index] is not None]
            expected = value is not None and (
                sum(peer < value for peer in peers),
                peers.count(value),
                len(peers),
            )
            assert row[f"{column}_rank"] == (expected or None)


def test_latest_and_superseded_rows_reconstruct_input(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, 0, rng.randint(1, 60)]), rng.choice([1, 1, 2, None]))
        for _ in range(400)
    ]
    source_df = table(spark, "key int, value int", rows).repartition(5)
    latest_rows = values(latest_per_key(source_df, ["key"]))
    assert len(latest_rows) == len({key for key, _ in rows})
    assert Counter(
        latest_rows + values(superseded_per_key(source_df, ["key"]))
    ) == Counter(rows)


def test_as_of_join_ignores_future_rows(spark):
    facts_df = table(
        spark,
        "key string, time int",
        [("a", 1), ("a", 2), ("a", 2), ("a", 4), ("a", 9), ("b", 9), (None, 9)],
    )
    timeline_df = table(
        spark,
        "key string, time int, state string",
        [("a", 2, "x"), ("a", 5, None), ("a", 10, "z")],
    )
    assert [
        row[2] for row in values(joins.join_as_of(facts_df, timeline_df, "key", "time"))
    ] == [
        None,
        "x",
        "x",
        "x",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("lookup_rows", [2, 10**9], ids=["broadcast", "salted"])
def test_lookup_join_matches_plain_join(spark, how, lookup_rows):
    df = spark.range(500).withColumn("key", expr("IF(id < 300, 0, nullif(id % 7, 6))"))
    lookup_df = table(spark, "key bigint, label string", [(0, "hot"), (3, "cold")])
    key_counts_df = df.groupBy("key").count()
    joined_df = joins.join_lookup(
        df, lookup_df, key_counts_df, lookup_rows=lookup_rows, spread_by=["id"], how=how
    )
    assert values(joined_df) == values(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("cell_size", "broadcast_rows"), [(5000, 10**5), (40, 10**5), (150, 0)]
)
def test_nearest_neighbours_are_exact(spark, monkeypatch, cell_size, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(3)
    groups = {
        "mixed": np.vstack(
            [rng.random((500, 3)), np.full((300, 3), 0.5), [[40.0, 40.0, 40.0]]]
        ),
        "diagonal": np.repeat(rng.random((200, 1)), 3, axis=1),
        "lattice": rng.integers(0, 4, (250, 3)).astype(float),
        "three": rng.random((3, 3)),
        "alone": rng.random((1, 3)),
    }
    points = {
        f"{group}/{n}": (group, pos)
        for group, sample in groups.items()
        for n, pos in enumerate(sample)
    }
    rows = [(key, group, pos.tolist()) for key, (group, pos) in points.items()]
    source_df = table(spark, "key string, group string, position array<double>", rows)
    neighbours_df = nearest_neighbours(
        source_df, dimensions=3, count=5, cell_size=cell_size
    )
    brute_force.assert_nearest_neighbours(
        points, values(neighbours_df, "key", "rank", "neighbour", "distance"), count=5
    )


def test_clipping_is_exact_when_bounds_fall_inside_bins(spark):
    rng = np.random.default_rng(4)
    groups = {
        "narrow": 1e6 + rng.standard_t(3, 600),
        "heavy tails": rng.standard_cauchy(3000),
        "one value": np.array([0.1] * 100 + [1e9, -2e9]),
        "on the limit": np.array([0.0] * 9 + [1.0]),
        "single": np.array([-3.5]),
    }
    rows = [
        (group, value) for group, sample in groups.items() for value in sample.tolist()
    ]
    clipped = values(
        clip_outliers(table(spark, "g string, x double", rows), "x", ["g"])
    )
    assert [group for group, *_ in clipped] == sorted(groups)
    for group, *stats in clipped:
        assert stats == pytest.approx(brute_force.clip(groups[group]), rel=1e-12)


def test_clipping_scans_full_input_once_across_iterations(spark, monkeypatch):
    sample = np.random.default_rng(8).standard_cauchy(300_000).round(4) * 10
    original_summed, rows_read = clipping._summed, []

    def spy_summed(df, *keys):
        rows_read.append(df.count())
        return original_summed(df, *keys)

    monkeypatch.setattr(clipping, "_summed", spy_summed)
    source_df = spark.createDataFrame(
        pa.table({"g": np.zeros(len(sample), int), "x": sample})
    )
    ((_, *stats),) = values(clip_outliers(source_df, "x", ["g"]))
    assert stats == pytest.approx(brute_force.clip(sample), rel=1e-9) and stats[2] > 10
    assert rows_read[0] == len(sample) and 2 <= len(rows_read) <= 4
    assert sum(rows_read[1:]) < len(sample) / 100


def test_approx_quantiles_are_within_tolerance_and_independent_of_partitioning(spark):
    sample = np.random.default_rng(5).standard_cauchy(5001) + 3
    rows = [("a", x, None) for x in (*sample.tolist(), math.nan, math.inf)] + [
        ("b", None, 7)
    ]
    source_df = table(spark, "g string, x double, n int", rows)
    results = [
        values(
            approx_quantiles(
                source_df.repartition(partitions), ["x", "n"], [0.01, 0.5, 0.9], ["g"]
            )
        )
        for partitions in (1, 7)
    ]
    expected = pytest.approx(np.quantile(sample, [0.01, 0.5, 0.9]), rel=0.01)
    assert (
        results[0] == results[1] == [("a", [expected, None]), ("b", [None, [7.0] * 3])]
    )


@pytest.mark.parametrize("distinct", [1, 4, 6, 7])
def test_clustering_leaves_no_empty_segments_on_skewed_data(spark, distinct):
    rows = [([0.1, 0.1],)] * 3000 + [
        ([0.1 + step * 1e-7, 0.1],) for step in range(1, distinct)
    ]
    segments = defaultdict(set)
    for row in segment_points(
        table(spark, "position array<double>", rows), 2, 6
    ).collect():
        segments[tuple(row.position)].add(row.segment)
    assert all(len(segment_ids) == 1 for segment_ids in segments.values())
    assert set.union(*segments.values()) == set(range(min(distinct, 6)))


def test_regression_is_robust_to_outliers_nulls_and_non_finite_values(spark):
    bad_rows = [
        (math.nan, 1.0),
        (math.inf, 1.0),
        (None, 1.0),
        (1e300, -1e300),
        (0.5, math.nan),
        (0.5, None),
    ]
    df = table(
        spark, "x double, y double", [(n / 500, n / 250) for n in range(500)] + bad_rows
    )
    df = df.withColumns({"constant": lit(3), "absent": lit(None).cast("double")})
    estimates = df.select(
        "x", Trainer(df, df.columns).typical_value("y", ["x", "constant", "absent"])
    ).collect()
    assert all(math.isfinite(estimate) for _, estimate in estimates)
    assert max(abs(estimate - 2 * x) for x, estimate in estimates[:500]) < 0.06


@pytest.mark.parametrize(
    "targets", [[], [7.0], [7.0] * 5, [-1e308, 1e308] * 3, [0.0, 5e-324] * 3]
)
def test_estimates_stay_finite_on_degenerate_targets(spark, targets):
    df = table(spark, "x int, y double", [*enumerate(targets), (9, None)])
    estimate_col = Trainer(df, ["x", "y"]).typical_value("y", ["x"])
    assert all(
        math.isfinite(estimate) for (estimate,) in df.select(estimate_col).collect()
    )


@pytest.mark.parametrize("label", ["id < 50", "true", "false", "CAST(NULL AS BOOLEAN)"])
def test_probabilities_stay_between_zero_and_one_on_degenerate_labels(spark, label):
    df = spark.range(100).withColumn("label", expr(label))
    probability_col = Trainer(df, ["id"]).probability("label", ["id"])
    assert all(
        0 < probability < 1 for (probability,) in df.select(probability_col).collect()
    )


def test_allow_list_deduplicates_case_insensitively_and_preserves_order(spark):
    df = table(spark, "a int, B int, c int", [])
    assert select_allowed_columns(df, ["C", "unknown", "b", "c"]).columns == ["c", "B"]
    with pytest.raises(ValueError, match="names none"):
        select_allowed_columns(df, ["unknown"])


def test_conform_matches_by_name_and_keeps_extra_columns(spark):
    schema = StructType.fromDDL("code string, amount bigint, absent date")
    conformed_df = conform_to_schema(
        table(spark, "extra int, Amount string, CODE string", [(1, "12", "007")]),
        schema,
    )
    assert conformed_df.first().asDict() == {
        "code": "007",
        "amount": 12,
        "absent": None,
        "extra": 1,
    }


@pytest.mark.parametrize("amount", ["douze", 12.5, math.nan])
def test_conform_rejects_lossy_casts(spark, amount):
    df = spark.range(1).select(lit(amount).alias("amount"))
    with pytest.raises(Exception, match="amount must be bigint"):
        conform_to_schema(df, StructType.fromDDL("amount bigint")).collect()


def test_lineage_is_filled_only_when_extraction_timestamp_is_missing(spark):
    lineage_cols = ("extraction_timestamp", "extraction_date")
    df = statements(
        spark,
        statement(at=None, extraction_date=NOVEMBER.date()),
        statement(extraction_date=None),
    )
    filled_df = fill_missing_lineage(df, MARCH)
    assert values(filled_df, *lineage_cols) == [(DECEMBER, None), (MARCH, MARCH.date())]
    assert values(fill_missing_lineage(filled_df, NOVEMBER)) == values(filled_df)
    assert (
        values(fill_missing_lineage(to_source_rows(df), MARCH), *lineage_cols)
        == [(MARCH, MARCH.date())] * 2
    )
