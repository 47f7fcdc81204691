"""Null checks across multiple columns. NaN and empty strings are not treated as null."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, isnull, when


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null. Supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def null_column_names(columns: Iterable[str]) -> Column:
    """Return an array of the names of the null columns, in input order."""
    return names_where({name: isnull(quoted(name)) for name in columns})


def null_bitmask(columns: Iterable[str]) -> Column:
    """Return a bitmask with bit n set if column n is null. Supports at most 63 columns."""
    bits = (
        f"IF({quoted(name)} IS NULL, {1 << bit}L, 0L)"
        for bit, name in enumerate(columns)
    )
    return expr(" | ".join(bits))
