"""Deterministic deduplication of rows that share a key.

The row from the latest snapshot is kept, and null snapshots count as the oldest. Ties are broken
by the other columns from left to right, ascending with nulls last. The result therefore never
depends on input order, partitioning or task retries.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType, VariantType

from bilanlake.functions.nulls import quoted
from bilanlake.schemas import SNAPSHOT


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key.

    Spark applies the limit of one row per key in every input task before the shuffle, so each
    task shuffles at most one row per key, regardless of the number of duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(*_dedup_order(df, keys))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def superseded_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that ``latest_per_key`` drops, including exact duplicates of a kept row.

    Duplicates cannot be pruned before the shuffle here, so keys are salted by input partition to
    avoid skew. Only the top row from each partition is then ranked again in a single task.
    """
    sort_order = _dedup_order(df, keys)
    salted_window = Window.partitionBy(*keys, "_piece").orderBy(*sort_order)
    row_number = F.row_number().over(salted_window)
    return (
        df.withColumn("_piece", spark_partition_id())
        .withColumn("_piece", when(row_number > 1, col("_piece")))
        .withColumn("_place", row_number)
        .filter("_piece IS NOT NULL OR _place > 1")
        .drop("_piece", "_place")
    )


def _dedup_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    sortable_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    non_key_columns = [name for name in sortable_columns if name not in keys]
    snapshot_order = [desc_nulls_last(SNAPSHOT)] if SNAPSHOT in non_key_columns else []
    tie_breakers = [_ascending(name) for name in non_key_columns if name != SNAPSHOT]
    return [*snapshot_order, *tie_breakers] or [_ascending(keys[0])]


@cache
def _ascending(name: str) -> Column:
    return asc_nulls_last(quoted(name))
