"""Source configuration and file format handling for delivered and landed snapshots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bilanlake.schemas import source_schema
from bilanlake.sources.location import Location

_CSV_DIALECT = {"header": "true", "escape": '"'}

# Publisher exports have one record per line, so large files can be split across tasks.
_EXPORT_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "enforceSchema": "false", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}

# Landed copies preserve surrounding whitespace, line breaks, all-null columns and the distinction
# between empty strings and nulls. The CSV writer leaves nulls unquoted and quotes empty strings;
# the reader only distinguishes them if nullValue is set to a different sentinel.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": "false"},
}
_CSV_COPY_OPTIONS = {"multiLine": "true", "lineSep": "\n", "nullValue": "\0null"}


class MissingColumns(ValueError):
    """Raised when a delivery is missing a column that its source requires."""


@dataclass(frozen=True)
class Source:
    """A dataset published as full snapshots at a URL that Spark can read.

    A text source may declare a DDL ``schema``, such as ``siren string, ebe bigint``, in CSV field
    order. It is then parsed line by line, and invalid lines are quarantined.
    """

    name: str
    url: str
    description: str | None = None
    active: bool | None = True
    format: str | None = None
    schema: str | None = None
    delimiter: str = ","

    @property
    def is_active(self) -> bool:
        """True unless ``active`` is explicitly set to False."""
        return self.active is not False

    @property
    def file_format(self) -> str:
        """The declared format, falling back to the one inferred from the URL."""
        return guess_format(self.url) if self.format is None else self.format.lower()

    @property
    def parses_lines(self) -> bool:
        """Whether a delivery is validated line by line rather than accepted or rejected whole.

        JSON fields are named, so a JSON source with a built-in schema need not declare one.
        """
        if self.file_format == "json":
            return bool(self.schema or source_schema(self.name))
        return self.file_format == "csv" and bool(self.schema)

    @property
    def line_schema(self) -> StructType:
        """The declared schema, falling back to the source's built-in schema."""
        return (
            StructType.fromDDL(self.schema) if self.schema else source_schema(self.name)
        )


def guess_format(url: str) -> str:
    """Infer CSV if the URL contains "csv" but not "parquet"; otherwise default to Parquet."""
    url_lower = url.lower()
    return "csv" if "csv" in url_lower and "parquet" not in url_lower else "parquet"


def read_export(
    location: Location, file_format: str | None = None, delimiter: str = ","
) -> DataFrame:
    """Read a publisher's file or directory. CSV fields stay strings to preserve leading zeros."""
    file_format = _validate_format(file_format or guess_format(location.uri))
    reader = location.spark.read.options(**_EXPORT_OPTIONS[file_format], sep=delimiter)
    return reader.load(location.pattern, file_format)


def write_copy(df: DataFrame, location: Location, file_format: str) -> None:
    """Write ``df`` to a new directory of part files that round-trips through ``read_copy``."""
    df.write.save(
        location.uri, file_format, **_WRITE_OPTIONS[_validate_format(file_format)]
    )


def read_copy(location: Location, file_format: str) -> DataFrame:
    """Read a directory written by ``write_copy``."""
    df = read_export(location, file_format)
    if file_format != "csv":
        return df
    reader = location.spark.read.options(**_EXPORT_OPTIONS["csv"], **_CSV_COPY_OPTIONS)
    return reader.csv(location.pattern, df.schema)


def _validate_format(file_format: str) -> str:
    if file_format not in _EXPORT_OPTIONS:
        raise ValueError(
            f"Unsupported format {file_format!r}; use one of {list(_EXPORT_OPTIONS)}"
        )
    return file_format
