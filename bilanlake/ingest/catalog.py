"""Derive source and batch metadata from the file paths in a landing zone listing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    lit,
    regexp_count,
    size,
    sort_array,
    split_part,
    substring,
    substring_index,
    translate,
    when,
)

from bilanlake.functions.file_names import NAME_PARTS, extract_name_parts
from bilanlake.functions.instants import batch_id_to_timestamp
from bilanlake.operators.columns import alias_columns
from bilanlake.operators.ranking import rank_values
from bilanlake.schemas import REGISTER_SOURCE, STATEMENTS_SOURCE
from bilanlake.sources.datasets import read_listing

PICKER_SIZE = 20


def parse_file_names(listing: DataFrame) -> DataFrame:
    """Parse each file name into columns. ``batch_ts`` is null if the file cannot be loaded."""
    # Wrapping the regex in a generator evaluates it once per row, not once per downstream filter.
    parsed = explode(array(extract_name_parts("path"))).alias("parts")
    files = listing.filter(~col("path").endswith("/")).select("*", parsed)
    parts = [f"parts[{position}] AS {name}" for position, name in enumerate(NAME_PARTS)]
    return files.selectExpr(*listing.columns, *parts).withColumn(
        "batch_ts", batch_id_to_timestamp(col("batch_id"))
    )


def filter_loadable_files(listing: DataFrame) -> DataFrame:
    """Return files with a well-formed name and a valid timestamp, with their parsed name parts."""
    return parse_file_names(listing).filter("batch_ts IS NOT NULL")


def find_unloadable_files(listing: DataFrame) -> DataFrame:
    """Return files with a malformed name (``bad_name``) or invalid timestamp (``bad_instant``)."""
    reason = when(col("batch_id") == "", "bad_name").otherwise("bad_instant")
    rejected = parse_file_names(listing).filter("batch_ts IS NULL")
    return rejected.select("path", reason.alias("reason"), "size_bytes")


def with_recency_rank(batches: DataFrame) -> DataFrame:
    """Add a ``recency`` rank (1 is the latest) and the ``total`` count to distinct batch ids."""
    ranked = rank_values(batches.withColumn("count", lit(1)), "batch_id")
    return ranked.selectExpr(*batches.columns, "total - below AS recency", "total")


def group_by_batch(files: DataFrame) -> DataFrame:
    """Aggregate loadable files into one row per batch, with its paths and recency rank."""
    per_source = files.groupBy("batch_id", "source").agg(
        F.sum("size_bytes").alias("bytes"), collect_list("path").alias("paths")
    )
    batches = per_source.groupBy("batch_id").agg(
        *alias_columns(
            file_count=F.sum(size("paths")),
            source_count=count("*"),
            total_bytes=F.sum("bytes"),
            paths=sort_array(flatten(collect_list("paths"))),
        )
    )
    return with_recency_rank(batches).select(
        "batch_id", "recency", *batches.columns[1:]
    )


def get_latest_batch_per_period(files: DataFrame) -> DataFrame:
    """Return the latest batch id overall (``all``), per month and per day.

    A load by date scans only that month's folder, so a batch in the wrong folder counts only
    towards ``all``.
    """
    month = substring("batch_id", 1, 7)
    day = substring("batch_id", 1, 10)
    folder_matches_month = concat_ws("-", "folder_year", "folder_month") == month
    batches = files.groupBy("batch_id").agg(
        bool_or(folder_matches_month).alias("well_filed")
    )
    overall = lit("all")
    periods = when(col("well_filed"), array(overall, month, day)).otherwise(
        array(overall)
    )
    return (
        batches.select("batch_id", explode(periods).alias("period"))
        .groupBy("period")
        .agg(
            F.max("batch_id").alias("latest_batch_id"), count("*").alias("batch_count")
        )
    )


def suggest_batches(listing: DataFrame, picker_size: int = PICKER_SIZE) -> DataFrame:
    """Extract each distinct ``<date>_<time>`` id after a path's first ``__``, without validation.

    Parsing is lenient so that an operator can see batches that a load would reject.
    """
    candidate = substring_index(split_part("path", lit("__"), lit(2)), ".", 1)
    ids = listing.select(candidate.alias("batch_id"))
    ids = ids.filter(regexp_count("batch_id", lit("_")) == 1).distinct()
    return with_recency_rank(ids).select(
        "batch_id",
        *alias_columns(
            batch_date=_date_part(),
            batch_time=translate(_time_part(), "-", ":"),
            recency=col("recency"),
            in_picker=col("recency") <= picker_size,
            total_batches=col("total"),
        ),
    )


def count_files_per_source(listing: DataFrame) -> DataFrame:
    """Return one row with the statements, register and total file counts.

    A path that contains both source names counts as a statements file.
    """
    is_statements, is_register = (
        col("path").contains(name) for name in (STATEMENTS_SOURCE, REGISTER_SOURCE)
    )
    return listing.agg(
        *alias_columns(
            ratios_files=count_if(is_statements),
            register_files=count_if(is_register & ~is_statements),
            total_files=count_if(is_statements | is_register),
        )
    )


def _date_part() -> Column:
    return substring_index("batch_id", "_", 1)


def _time_part() -> Column:
    return substring_index("batch_id", "_", -1)


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every loadable file with its source, month folder and batch."""
    return filter_loadable_files(read_listing(spark, data_dir)).select(
        "path",
        "source",
        "folder_year",
        "folder_month",
        *alias_columns(batch_date=_date_part(), batch_time=_time_part()),
        "batch_id",
        "batch_ts",
    )


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that cannot be loaded, with the rejection reason."""
    return find_unloadable_files(read_listing(spark, data_dir))


def files_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed batches with their files, ranked by recency."""
    return group_by_batch(filter_loadable_files(read_listing(spark, data_dir)))


def latest_batch_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch that a load would select by default, for each month and for each day."""
    return get_latest_batch_per_period(
        filter_loadable_files(read_listing(spark, data_dir))
    )


def list_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all candidate batch ids in landed paths, flagging the latest twenty for a picker."""
    return suggest_batches(read_listing(spark, data_dir))
