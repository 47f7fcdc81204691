"""Emit one alert per statement, the first time it is scored as critical."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from bilanlake.functions.indicators import CRITICAL
from bilanlake.plans.cleaning import clean_companies, complete_statements
from bilanlake.plans.enrichment import with_risk
from bilanlake.schemas import (
    SCORE,
    SECTOR,
    SIGNAL,
    SIREN,
    SNAPSHOT,
    STATE,
    STATEMENT_KEY,
    STATEMENTS_SOURCE,
)
from bilanlake.sources.keyed import KeyedTable
from bilanlake.sources.scratch import materialize, shared_folder, work_folder
from bilanlake.sources.warehouse import Warehouse
from bilanlake.streaming.increments import start, stream_history

ALERTS_TABLE = "critical_alerts"


def start_alerts(
    statements_raw: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start appending alerts for a stream of raw statements, enriched from static clean companies.

    Alerts are deduplicated against the alert table, so neither a later snapshot nor a replayed
    micro-batch repeats one. Duplicates within a micro-batch are aggregated before the shuffle,
    which a streaming ``dropDuplicates`` would not do. Existing alerts and labels are read only for
    the companies in the micro-batch, and the write is skipped if there are no new alerts.
    """
    alerts = KeyedTable(warehouse.location(ALERTS_TABLE))
    key_cols = list(STATEMENT_KEY)
    labels = KeyedTable(shared_folder(warehouse.spark).temporary_child("labels"))
    labels.replace(companies.select(SIREN, SECTOR, STATE))

    def add_labels(candidates_df: DataFrame, sirens_df: DataFrame | None) -> DataFrame:
        joined_df = candidates_df.join(labels.read(sirens_df), SIREN, "left")
        return joined_df.select(
            *key_cols, f"first.{SCORE}", f"first.{SNAPSHOT}", SECTOR, STATE
        )

    def append_new_alerts(batch_df: DataFrame) -> None:
        candidates_df = batch_df.groupBy(key_cols).agg(
            F.min(struct(SNAPSHOT, SCORE)).alias("first")
        )
        if not alerts.exists():
            alerts.replace(add_labels(candidates_df, sirens_df=None))
            return
        with alerts.location.scratch_child("_increment") as scratch_dir:
            staged_df = materialize(candidates_df, "seen", scratch_dir)
            existing_df = alerts.read(staged_df.select(SIREN).distinct())
            new_df = materialize(
                staged_df.join(existing_df, key_cols, "left_anti"), "new", scratch_dir
            )
            if not new_df.isEmpty():
                sirens_df = new_df.select(SIREN).distinct()
                alerts.replace(
                    alerts.read(sirens_df).unionByName(add_labels(new_df, sirens_df)),
                    sirens_df,
                )

    scored_df = with_risk(complete_statements(statements_raw))
    critical_df = scored_df.filter(col(SIGNAL) == CRITICAL).select(
        *key_cols, SCORE, SNAPSHOT
    )
    return start(
        critical_df, append_new_alerts, warehouse.progress(ALERTS_TABLE), every=every
    )


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process new statement history files and return all alerts raised so far."""
    warehouse = Warehouse(work_folder(spark, work_dir))
    statements = stream_history(spark, data_dir, STATEMENTS_SOURCE)
    start_alerts(
        statements, clean_companies(spark, data_dir), warehouse
    ).awaitTermination()
    return KeyedTable(warehouse.location(ALERTS_TABLE)).read()
