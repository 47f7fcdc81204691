"""Strict parsing of line-delimited CSV and JSON exports.

Schemas are declared, never inferred. Each parser keeps its input columns and adds ``accepted`` and
the schema's columns, which are all null for rejected lines. Missing values do not cause rejection.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_csv,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LINE = "raw_line"

_CORRUPT_RECORD = "_corrupt_record"
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD}
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}

# Spark's CSV parser fails the whole job if a line exceeds its field limit. Lines long enough to
# do so are only parsed after a regex has validated their field count.
_PARSER_FIELDS = 20_000

# Spark's casts accept '12.5' as an integer and '2024' as a date; both are invalid in an export.
_STRICT_TYPE_PATTERNS = {
    LongType(): r"\A-?[0-9]+\z",
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_csv_lines(
    lines_df: DataFrame, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Parse delimited lines, skipping empty lines and header rows at any position.

    Empty fields become null, whether quoted or not. A line is rejected if it has the wrong field
    count, however large, or a value that does not match its declared type.
    """
    if len(delimiter) != 1:
        raise ValueError(f"The delimiter must be one character, not {delimiter!r}")
    line = col(LINE)
    records_df = lines_df.filter(
        (line != "") & ~line.startswith(schema.names[0] + delimiter)
    )

    sep_re = rf"\x{{{ord(delimiter):x}}}"
    field_re = rf'(?:"(?:[^"]++|"")*+"|(?!")[^{sep_re}]*+)'
    has_all_fields = line.rlike(
        rf"\A{field_re}(?:{sep_re}{field_re}){{{len(schema) - 1}}}\z"
    )
    parsable_line = when((length(line) < _PARSER_FIELDS) | has_all_fields, line)
    string_schema = ", ".join(
        f"`{name}` string" for name in [*schema.names, _CORRUPT_RECORD]
    )
    record = from_csv(parsable_line, string_schema, {**_CSV_OPTIONS, "sep": delimiter})
    parsed_df = records_df.withColumn("_record", record)
    raw_values = {name: expr(f"nullif(_record.`{name}`, '')") for name in schema.names}
    is_well_formed = isnotnull("_record") & isnull(f"_record.{_CORRUPT_RECORD}")
    return _cast_and_validate(
        parsed_df, lines_df.columns, schema, is_well_formed, raw_values
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON Lines records, skipping blank lines and ignoring unknown keys.

    A line is rejected unless it contains exactly one object whose values match the schema.
    """
    line = col(LINE)
    date_columns = [field.name for field in schema if field.dataType == DateType()]
    record_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in date_columns
                else field
            )
            for field in schema
        ]
    ).add("_seal", StringType())

    # from_json ignores anything after the first object. To detect trailing content, wrap the line
    # in an array with a sentinel after it, which is the second element only if there is none.
    sentinel = xxhash64(line).cast("string")
    wrapped_line = concat(
        lit('{"items":['), line, lit(',{"_seal":'), sentinel, lit("}]}")
    )
    envelope = (
        StructType()
        .add("items", ArrayType(record_schema))
        .add(_CORRUPT_RECORD, StringType())
    )
    parsed_df = (
        lines_df.filter(trim(line) != "")
        .withColumn("_envelope", from_json(wrapped_line, envelope, _JSON_OPTIONS))
        .withColumn("_record", get("_envelope.items", 0))
    )
    is_well_formed = (
        isnull(f"_envelope.{_CORRUPT_RECORD}")
        & isnotnull("_record")
        & get("_envelope.items", 1)["_seal"].eqNullSafe(sentinel)
    )
    raw_values = {name: col("_record")[name] for name in date_columns}
    return _cast_and_validate(
        parsed_df, lines_df.columns, schema, is_well_formed, raw_values
    )


def _cast_and_validate(
    parsed_df: DataFrame,
    input_columns: list[str],
    schema: StructType,
    is_well_formed: Column,
    raw_values: dict[str, Column],
) -> DataFrame:
    """Cast ``raw_values``, take the remaining fields from ``_record``, and set ``accepted``."""
    values, checks = {}, [is_well_formed]
    for field in schema:
        raw_value = raw_values.get(field.name)
        if raw_value is None:
            values[field.name] = expr(f"_record.`{field.name}`")
        elif field.dataType == StringType():
            values[field.name] = raw_value
        else:
            has_valid_format = raw_value.rlike(
                _STRICT_TYPE_PATTERNS.get(field.dataType, "")
            )
            values[field.name] = when(
                has_valid_format, raw_value.try_cast(field.dataType)
            )
            checks.append(raw_value.isNull() | values[field.name].isNotNull())
    accepted = col("accepted")
    return parsed_df.withColumn("accepted", reduce(and_, checks)).select(
        *input_columns,
        accepted,
        *(when(accepted, value).alias(name) for name, value in values.items()),
    )
