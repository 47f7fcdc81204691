"""As-of joins and skew-resistant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 200_000
SALT_BUCKETS = 20_000


def join_as_of(
    facts: DataFrame, history: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each fact to the latest history row for its key at or before the fact's time.

    ``history`` must be unique on key and time. Unmatched facts get nulls. The lookup runs on
    distinct (key, time) pairs only, so a window partition holds at most two rows per timestamp,
    however many facts share the key.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    entries = history.filter(isnotnull(time_col)).select(
        key, time_col, struct(*value_cols).alias("_entry")
    )
    probes = facts.select(key, time_col).distinct()
    running_window = (
        Window.partitionBy(key)
        .orderBy(time_col, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        entries.unionByName(probes, allowMissingColumns=True)
        .withColumn("_is_probe", isnull("_entry"))
        .withColumn("_entry", last("_entry", ignorenulls=True).over(running_window))
        .filter("_is_probe")
        .select(key, time_col, "_entry.*")
    )
    return facts.join(matches, [key, time_col], "left")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    *,
    lookup_rows: int,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a narrow lookup table, handling skewed join keys.

    ``key_counts`` holds the join keys and each key's row ``count``. ``lookup_rows`` is the lookup
    table's row count. A small lookup is broadcast. A large one uses a shuffle join, with each hot
    key salted by a hash of ``spread_by`` into a number of buckets proportional to its count.
    """
    join_keys = [name for name in key_counts.columns if name != "count"]
    if lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), join_keys, how)

    # A hot key fills more than one bucket, so there are fewer than SALT_BUCKETS keys to broadcast.
    row_share = col("count") / key_counts.agg(F.sum("count")).scalar()
    key_buckets = key_counts.filter("count > 1").select(
        *join_keys, ceil(row_share * SALT_BUCKETS).alias("_pieces")
    )
    hot_keys = broadcast(key_buckets.filter("_pieces > 1"))
    num_buckets = expr("coalesce(_pieces, 1)")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_buckets))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
