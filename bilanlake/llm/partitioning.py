"""Helpers for partition sizing and skew-aware joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, xxhash64

from bilanlake.operators.joins import MAX_BROADCAST_ROWS, join_lookup

MAX_BROADCAST_BYTES = 16 << 20


def choose_partition_count(
    spark: SparkSession, total: int = 0, per_piece: int = 1
) -> int:
    """Return the partition count for a target partition size of ``per_piece``.

    The result is at least ``spark.sql.shuffle.partitions``.
    """
    return max(
        math.ceil(total / per_piece),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def broadcast_or_salted_join(
    rows: DataFrame, settings: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``settings``, a materialized lookup table with one row per join key.

    The table is broadcast if its estimated size is at most ``MAX_BROADCAST_BYTES``. Otherwise both
    sides are shuffled, and hot keys are salted with a hash of ``spread_by``.
    """
    size_bytes = settings.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(settings), key, "left")
    packed = rows.select(
        key, xxhash64(*spread_by).alias("_spread"), struct("*").alias("_row")
    )
    joined = join_lookup(
        packed,
        settings,
        rows.groupBy(key).count(),
        lookup_rows=MAX_BROADCAST_ROWS + 1,
        spread_by=["_spread"],
        how="left",
    )
    return joined.select("_row.*", *settings.drop(key).columns)


def skew_join_aggregate(
    rows: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on the same key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. The join would otherwise reuse the aggregate's partitioning, so it is rebalanced first.
    """
    return rows.join(agg_df.hint("rebalance"), key, how)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
