"""Helpers for selecting, aliasing and casting columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from bilanlake.functions.nulls import quoted


def alias_columns(
    expressions: Mapping[str, Column] | None = None, /, **kwargs: Column
) -> list[Column]:
    """Alias each expression to its key, for use in ``select`` and ``agg``."""
    return [
        column.alias(name) for name, column in {**(expressions or {}), **kwargs}.items()
    ]


def select_allowed_columns(df: DataFrame, allowed: Iterable[str]) -> DataFrame:
    """Select columns in allow-list order, ignoring case, duplicates and unknown names."""
    existing_cols = {name.lower(): name for name in df.columns}
    allowed_cols = dict.fromkeys(name.lower() for name in allowed)
    selected_cols = [
        quoted(existing_cols[name]) for name in allowed_cols if name in existing_cols
    ]
    if not selected_cols:
        raise ValueError("The allow-list names none of the table's columns")
    return df.select(*selected_cols)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match ``schema``, keeping any extra columns at the end.

    Names are matched case-insensitively, and missing columns are filled with nulls. A value that
    does not fit its target type fails the job instead of being truncated or set to null.
    """
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if df.dtypes[: len(expected_dtypes)] == expected_dtypes:
        return df
    input_fields = {field.name.lower(): field for field in df.schema}
    cast_cols = [
        _cast_to_declared_type(input_fields.pop(field.name.lower(), None), field)
        for field in schema
    ]
    return df.select(
        *cast_cols, *(quoted(field.name) for field in input_fields.values())
    )


def _cast_to_declared_type(
    actual: StructField | None, declared: StructField
) -> Column | str:
    if actual is None:
        return lit(None).cast(declared.dataType).alias(declared.name)
    if (actual.name, actual.dataType) == (declared.name, declared.dataType):
        return quoted(actual.name)
    value = col(quoted(actual.name))
    cast_value = value.try_cast(declared.dataType)
    is_lossy = value.isNotNull() & cast_value.isNull()
    if isinstance(actual.dataType, FractionalType) and isinstance(
        declared.dataType, IntegralType
    ):
        is_lossy |= cast_value != value
    error_prefix = (
        f"{declared.name} must be {declared.dataType.simpleString()}, found: "
    )
    cast_error = raise_error(concat(lit(error_prefix), value.cast("string")))
    return when(is_lossy, cast_error).otherwise(cast_value).alias(declared.name)
