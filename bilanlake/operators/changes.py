"""Change detection between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct, when

from bilanlake.functions.nulls import quoted
from bilanlake.schemas import LINEAGE


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    *,
    only_new: str,
    only_old: str,
    different: str,
    same: str | None = None,
) -> DataFrame:
    """Return one row per key in either input, with ``old`` and ``new`` structs and an ``outcome``.

    Both inputs must have the same columns and unique, non-null keys, so the join cannot be skewed.
    The struct of a missing side is null. The comparison is null-safe, treats NaNs as equal and
    ignores lineage columns. The keyword arguments set the outcome labels; unchanged rows are
    dropped unless ``same`` is given.
    """
    value_cols = [name for name in old_df.columns if name not in keys]
    value_struct = struct(*map(quoted, value_cols))
    joined_df = old_df.select(*keys, value_struct.alias("old")).join(
        new_df.select(*keys, value_struct.alias("new")), list(keys), "full"
    )
    compare_cols = [quoted(name) for name in value_cols if name not in LINEAGE]
    is_equal = expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in compare_cols) or "true"
    )
    outcome = (
        when(isnull("old"), only_new)
        .when(isnull("new"), only_old)
        .when(is_equal, same)
        .otherwise(different)
    )
    return joined_df.withColumn("outcome", outcome).filter("outcome IS NOT NULL")
