"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bilanlake.sources.location import Location

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> Location:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bilanlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def work_folder(spark: SparkSession, work_dir: str | None = None) -> Location:
    """Return the location for a job's tables: ``work_dir`` or a new path in shared storage."""
    if work_dir is not None:
        return Location(spark, work_dir)
    folder = shared_folder(spark) / f"work-{uuid.uuid4().hex}"
    log.info("Storing tables in %s", folder.uri)
    return folder


def materialize(
    rows: DataFrame, prefix: str, parent_dir: Location | None = None
) -> DataFrame:
    """Materialize a DataFrame to avoid recomputing it in a plan that reads it several times.

    It is written as Parquet to shared storage, so it survives executor loss and later scans benefit
    from column pruning. The files are deleted when the application exits, or along with the
    scratch directory ``parent_dir`` if one is given.
    """
    path = (parent_dir or shared_folder(rows.sparkSession)).temporary_child(
        prefix
    ) / "rows"
    rows.write.parquet(path.uri, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path.pattern)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
