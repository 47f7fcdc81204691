"""Build and parse landing paths: ``raw_data/<yyyy-MM>/<source>__<batch id>.<format>``."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split

from bilanlake.functions.instants import format_batch_id, parse_batch_id

RAW_FOLDER = "raw_data"
LOADABLE_FORMATS = ("parquet", "csv")
SNAPSHOT_EXTENSIONS = (".parquet", ".csv", ".json")

NAME_PARTS = ("folder_year", "folder_month", "source", "batch_id")
_LOADABLE_PATH_PATTERN = (
    r"[^\r\n]*?/([0-9]{4})-([0-9]{2})/([^\r\n]+)"
    r"__([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})"
    rf"\.(?:{'|'.join(LOADABLE_FORMATS)})"
)


def build_landing_path(
    source: str, batch: datetime, file_format: str, raw_folder: str = RAW_FOLDER
) -> str:
    """Return the snapshot path for a source and batch, relative to the landing root."""
    batch_id = format_batch_id(batch)
    return f"{raw_folder}/{batch_id[:7]}/{source}__{batch_id}.{file_format}"


def parse_source_and_batch(path: str) -> tuple[str, str] | None:
    """Return a path's source and batch id, or None if its name or timestamp is malformed."""
    match = re.fullmatch(_LOADABLE_PATH_PATTERN, path)
    try:
        return match and (match[3], format_batch_id(parse_batch_id(match[4])))
    except ValueError:
        return None


def extract_name_parts(path: Column | str) -> Column:
    """Extract a path's ``NAME_PARTS`` as an array; all are empty if the path does not match."""
    delimited_parts = regexp_replace(
        path, rf"(?s)\A(?:{_LOADABLE_PATH_PATTERN}|.*)\z", "$1\n$2\n$3\n$4"
    )
    return split(delimited_parts, "\n")


def snapshot_path(file_path: Column | str) -> Column:
    """Return a file's snapshot path: the parent folder of a part file, else the file itself."""
    return regexp_replace(file_path, r"(\.(?:parquet|csv|json))/[^/]+\z", "$1")
