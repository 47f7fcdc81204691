"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import UTC, date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from bilanlake.schemas import RATIOS, history_schema

NOVEMBER = datetime(2025, 11, 3, 9, 15, tzinfo=UTC)
DECEMBER = datetime(2025, 12, 3, 14, 30, 15, tzinfo=UTC)
# In the test session's time zone, 02:30 is in the DST gap and this instant is on the previous day.
MARCH = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)

# Ratios that trigger four hard alerts.
CRITICAL = {
    "taux_d_endettement": 200.0,
    "ratio_de_liquidite": 0.5,
    "autonomie_financiere": 10.0,
    "capacite_de_remboursement": 6.0,
}

TABLES = (
    "ratios_inpi_raw",
    "stock_entreprises_raw",
    "ratios_inpi",
    "stock_entreprises",
    "landing_files",
    "data_sources",
    "stock_csv_lines",
    "ratios_json_lines",
)


def statement(siren="000000001", closing=2023, at=DECEMBER, revenue=1000, **figures):
    """Build a complete statement row with no alerts. ``closing`` is a date or a year (Dec 31)."""
    return {
        "siren": siren,
        "date_cloture_exercice": (
            date(closing, 12, 31) if isinstance(closing, int) else closing
        ),
        "chiffre_d_affaires": revenue,
        **dict.fromkeys(["marge_brute", "ebe", "ebit", "resultat_net"], 100),
        **dict.fromkeys(RATIOS, 2.0),
        "autonomie_financiere": 50.0,
        "type_bilan": "C",
        "confidentiality": "Public",
        "extraction_timestamp": at,
        "extraction_date": at and at.date(),
        **figures,
    }


def company(siren="000000001", at=DECEMBER, activity="47.11B", **overrides):
    """Build a valid company register row."""
    return {
        "siren": siren,
        "categorieentreprise": "PME",
        "etatadministratifunitelegale": "A",
        "categoriejuridiqueunitelegale": 5710,
        "activiteprincipaleunitelegale": activity,
        "nomenclatureactiviteprincipaleunitelegale": "NAFRev2",
        "economiesocialesolidaireunitelegale": "N",
        "trancheeffectifsunitelegale": "11",
        "extraction_timestamp": at,
        "extraction_date": at and at.date(),
        **overrides,
    }


def frame(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def statements(spark, *rows):
    return frame(spark, rows, history_schema("ratios_inpi"))


def register(spark, *rows):
    return frame(spark, rows, history_schema("stock_entreprises"))


def to_source_rows(history_df):
    """Drop the lineage columns so that history rows match the source schema."""
    return history_df.drop("extraction_timestamp", "extraction_date")


def values(df, *columns):
    """Collect sorted rows as tuples, or scalars if one column is given. Time zones are kept."""
    rows = _sorted_rows((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir, query, tables=TABLES):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert two Arrow tables have the same schema and approximately equal rows, in any order."""
    assert list(map(_name_and_type, actual.schema)) == list(
        map(_name_and_type, expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    if _tables_equal(actual, expected):
        return
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"


def assert_same_rows(df, expected):
    """Assert a DataFrame's rows approximately equal ``expected``, in any order."""
    actual = df.toArrow()
    records = pa.array(expected, pa.struct(actual.schema))
    assert_same_table(actual, pa.Table.from_struct_array(records))


def _tables_equal(actual, expected):
    """Return whether two tables of equal size have exactly the same rows. Used as a fast path."""
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        return (
            connection.sql("FROM actual EXCEPT ALL FROM expected")
            .to_arrow_table()
            .num_rows
            == 0
        )


def _name_and_type(field):
    if pa.types.is_list(field.type):
        return field.name, [field.type.value_type]
    if pa.types.is_timestamp(field.type):
        return field.name, pa.timestamp("us", field.type.tz and "UTC")
    return field.name, field.type


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: list(map(_sort_key, row)))


def _sort_key(value):
    if value is None:
        return (2,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, float(f"{value:.9g}"))
    return (0, value)


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
