"""Exact ranks within groups of any size.

A window sorts a whole group in one task, so it is used directly only when all groups are small.
Otherwise rows are first aggregated to one count per distinct value, which removes skew from hot
values. The values are then range-partitioned into slices of roughly equal size. Each slice is
ranked independently, and a small table of cumulative offsets converts local ranks to global ones.

Values may be strings or numbers other than NaN. Group columns must not be null.
"""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from bilanlake.operators.columns import alias_columns
from bilanlake.operators.joins import join_lookup
from bilanlake.session import run_concurrently
from bilanlake.sources.scratch import materialize

ROWS_PER_SLICE = 100_000
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 20

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class _RankedCounts(NamedTuple):
    """Materialized value counts, their row count, and the same rows with ranks added."""

    counts: DataFrame
    size: int
    ranked: DataFrame


def rank_values(counts: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rank value counts, given one row with a ``count`` per group and distinct non-null value.

    Adds ``below``, the summed counts of the group's smaller values, and the group's ``total``.
    """
    return _rank_counts(counts, value, groups).ranked


def with_ranks(
    rows: DataFrame,
    values: Sequence[str],
    groups: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Add a struct ``<value>_rank`` for each value column to rows identified by ``row_key``.

    Its fields count the rows in the same group with a smaller value (``below``), the same value
    (``equal``) and any non-null value (``total``). The struct is null when the value is null.
    """
    rows = materialize(rows, "ranking")
    _, max_group_size = _row_counts(rows, groups)
    if max_group_size <= ROWS_PER_SLICE:
        return rows.withColumns(
            {f"{value}_rank": _window_rank(value, groups) for value in values}
        )

    def rank_distinct(value: str) -> _RankedCounts:
        counts = rows.filter(isnotnull(value)).groupBy(value, *groups).count()
        return _rank_counts(counts, value, groups)

    joined = rows
    for value, ranked_counts in zip(
        values, run_concurrently(rows.sparkSession, rank_distinct, values)
    ):
        rank = expr(f"struct(below, count AS equal, total) AS {value}_rank")
        lookup = ranked_counts.ranked.select(value, *groups, rank)
        joined = join_lookup(
            joined,
            lookup,
            ranked_counts.counts,
            lookup_rows=ranked_counts.size,
            spread_by=row_key,
            how="left",
        )
    return joined.select(*rows.columns, *(f"{value}_rank" for value in values))


def _row_counts(rows: DataFrame, groups: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the size of the largest group."""
    total, max_group_size = (
        rows.groupBy(*groups).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total or 0, max_group_size or 0


def _window_rank(value: str, groups: Sequence[str]) -> Column:
    window = Window.partitionBy(*groups).orderBy(asc_nulls_last(value))
    rank = alias_columns(
        below=F.rank().over(window).cast("long") - 1,
        equal=count(value).over(window.rangeBetween(0, 0)),
        total=count(value).over(window.rowsBetween(_START, _END)),
    )
    return when(isnotnull(value), struct(*rank))


def _rank_counts(counts: DataFrame, value: str, groups: Sequence[str]) -> _RankedCounts:
    counts = materialize(counts, "value-counts")
    size, max_group_size = _row_counts(counts, groups)
    if max_group_size <= ROWS_PER_SLICE:
        return _RankedCounts(
            counts, size, counts.withColumns(_running_counts(groups, value))
        )
    slice_key = ["_slice", *groups]
    sliced = counts.withColumn(
        "_slice", _slice_number(value, _choose_boundaries(counts, size, value))
    )
    slice_counts = sliced.groupBy(slice_key).agg(F.sum("count").alias("count"))
    offsets = slice_counts.withColumns(_running_counts(groups, "_slice")).drop("count")
    ranked = (
        sliced.withColumn("_within", _running_counts(slice_key, value)["below"])
        .join(offsets, slice_key, "left")
        .select(*counts.columns, expr("below + _within AS below"), "total")
    )
    return _RankedCounts(counts, size, ranked)


def _running_counts(groups: Sequence[str], order_by: str) -> dict[str, Column]:
    window = Window.partitionBy(*groups).orderBy(order_by)
    return {
        "below": F.sum("count").over(window.rowsBetween(_START, 0)) - col("count"),
        "total": F.sum("count").over(window.rowsBetween(_START, _END)),
    }


def _choose_boundaries(counts: DataFrame, size: int, value: str) -> list[Any]:
    """Choose ascending slice boundaries from a bounded sample. The choice never affects ranks."""
    num_slices = min(math.ceil(size / ROWS_PER_SLICE), MAX_SLICES)
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / size)
    samples = sorted(
        row[0] for row in counts.select(value).sample(fraction, seed=0).collect()
    )
    return samples[::SAMPLES_PER_SLICE]


def _slice_number(value: str, boundaries: Sequence[Any]) -> Column:
    """Count the boundaries below the value using binary search."""
    boundary_array = lit(boundaries)
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) < col(value), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
