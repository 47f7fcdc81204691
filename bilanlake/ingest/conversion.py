"""Convert text exports to typed Parquet and quarantine malformed lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from bilanlake.functions.instants import format_batch_id
from bilanlake.schemas import REGISTER_SCHEMA, STATEMENTS_SCHEMA, required_columns
from bilanlake.sources.datasets import read_table
from bilanlake.sources.formats import MissingColumns, Source
from bilanlake.sources.landing_zone import LandingZone
from bilanlake.sources.lines import LINE, parse_csv_lines, parse_json_lines
from bilanlake.sources.location import Location
from bilanlake.sources.scratch import work_folder
from bilanlake.sources.tables import PartitionedTable


class ConvertedExport:
    """A parsed export stored as two Parquet partitions: accepted rows and quarantined raw lines."""

    def __init__(self, location: Location):
        self._table = PartitionedTable(location, "lines")

    def store(self, parsed_df: DataFrame) -> None:
        """Overwrite both partitions in a single pass over the output of a line parser."""
        is_accepted = col("accepted")
        df = parsed_df.withColumn(LINE, when(~is_accepted, col(LINE)))
        partition = when(is_accepted, "accepted").otherwise("quarantined")
        self._table.replace_partitions(df, partition, also=["accepted", "quarantined"])

    def accepted(self) -> DataFrame:
        """Return the typed rows, ready to be landed or loaded."""
        return self._table.read(["accepted"]).drop("accepted", LINE)

    def quarantined(self) -> DataFrame:
        """Return the rejected lines in their raw form."""
        df = self._table.read(["quarantined"])
        return df.select(df.columns[: df.columns.index("accepted")])

    def outcomes(self) -> DataFrame:
        """Return each line's ``accepted`` flag and, for accepted lines, the parsed values."""
        return self._table.read().drop(LINE)


def land_text_source(zone: LandingZone, source: Source, batch: datetime) -> int:
    """Land a text source's accepted rows as Parquet and return the number of rejected lines.

    Rejected lines are written unchanged to the zone's quarantine, with their source and batch id.
    If a required column is absent from every line, raise ``MissingColumns`` and land nothing.
    """
    schema = source.line_schema
    lines = zone.spark.read.text(Location(zone.spark, source.url).pattern).toDF(LINE)
    if source.file_format == "csv":
        parsed_df = parse_csv_lines(lines, schema, source.delimiter)
    else:
        parsed_df = parse_json_lines(lines, schema)

    with zone.root.scratch_child("_parsing") as staging_dir:
        export = ConvertedExport(staging_dir)
        export.store(parsed_df)
        if missing := _find_missing_columns(source, lines, export):
            raise MissingColumns(f"{source.url} lacks {', '.join(missing)}")
        origin = lit(source.name).alias("source"), lit(format_batch_id(batch)).alias(
            "batch_id"
        )
        rejected_df = export.quarantined().select(*origin, LINE)
        quarantine_path = zone.quarantine.put(rejected_df, source.name, batch)
        zone.put(export.accepted(), source.name, batch)
    return zone.read(quarantine_path).count()


def _find_missing_columns(
    source: Source, lines: DataFrame, export: ConvertedExport
) -> list[str]:
    """Return the required columns that are missing from an export.

    An accepted CSV line has every declared column, whereas a JSON line may omit keys.
    """
    required = required_columns(source.name)
    accepted_df = export.accepted()
    declared = {name.lower(): name for name in accepted_df.columns}
    if undeclared := [name for name in required if name not in declared]:
        return undeclared
    row_count, *non_null_counts = accepted_df.agg(
        F.count("*"), *map(F.count, required)
    ).first()
    if not row_count:
        return [] if export.quarantined().isEmpty() else list(required)
    null_columns = [
        declared[name] for name, count in zip(required, non_null_counts) if not count
    ]
    return [
        name
        for name in null_columns
        if source.file_format == "json"
        and lines.filter(col(LINE).contains(f'"{name}"')).isEmpty()
    ]


def convert_csv_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the register's CSV export and return the parse result for each line."""
    export = ConvertedExport(work_folder(spark, work_dir) / "stock_csv")
    export.store(
        parse_csv_lines(read_table(spark, data_dir, "stock_csv_lines"), REGISTER_SCHEMA)
    )
    return export.outcomes()


def convert_json_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the statements' JSON export and return the parse result for each line."""
    export = ConvertedExport(work_folder(spark, work_dir) / "ratios_json")
    export.store(
        parse_json_lines(
            read_table(spark, data_dir, "ratios_json_lines"), STATEMENTS_SCHEMA
        )
    )
    return export.outcomes()
