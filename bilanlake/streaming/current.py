"""Incrementally update the current statements and the mart as raw rows arrive.

State is kept in the stored tables, which hold the latest version of every record. Selecting the
latest version is order-independent and idempotent, so late rows, duplicates and replayed
micro-batches need no special handling. Each micro-batch reads and writes only the rows of the
companies it affects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from bilanlake.operators.reports import union_by_name
from bilanlake.operators.versions import latest_per_key
from bilanlake.plans.cleaning import (
    complete_statements,
    label_companies,
    valid_companies,
)
from bilanlake.plans.mart import HEADLINE_COLUMNS, build_mart
from bilanlake.schemas import REGISTER_SOURCE, SIREN, STATEMENT_KEY, STATEMENTS_SOURCE
from bilanlake.session import run_concurrently
from bilanlake.sources.keyed import KeyedTable
from bilanlake.sources.scratch import materialize, work_folder
from bilanlake.sources.warehouse import Warehouse
from bilanlake.streaming.increments import start, stream_history

STATEMENTS_TABLE = f"{STATEMENTS_SOURCE}_live"
MART_TABLE = "company_mart_live"


class LiveStatements:
    """Maintains the latest complete version of each statement. Statements are never deleted."""

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(warehouse.location(STATEMENTS_TABLE))
        self._progress = warehouse.progress(STATEMENTS_TABLE)

    def follow(
        self, statements_raw: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start upserting from a stream of raw statement rows."""
        return start(
            complete_statements(statements_raw), self.merge, self._progress, every=every
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch of complete statements."""
        if not self.table.exists():
            _upsert_latest_records(self.table, batch_df, STATEMENT_KEY)
            return
        with self.table.location.scratch_child("_increment") as scratch_dir:
            _upsert_latest_records(
                self.table, materialize(batch_df, "rows", scratch_dir), STATEMENT_KEY
            )


class LiveMart:
    """Maintains the full mart from the latest valid version of every statement and company.

    The latest records of both sources are kept in state tables alongside the mart, including those
    it filters out. Affected companies are rebuilt from these tables, which corrects growth and
    labels and removes rows that no longer qualify.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(warehouse.location(MART_TABLE))
        self._progress = warehouse.progress(MART_TABLE)

    def follow(
        self,
        statements_raw: DataFrame,
        register_raw: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a single query over both raw streams, so their micro-batches never overlap."""
        updates_df = union_by_name(
            [
                complete_statements(statements_raw).select(
                    struct("*").alias("statement")
                ),
                valid_companies(register_raw).select(struct("*").alias("company")),
            ]
        )
        return start(updates_df, self._merge, self._progress, every=every)

    def _merge(self, batch_df: DataFrame) -> None:
        if not self.table.exists():
            self._rebuild(batch_df, touched=None)
            return
        with self.table.location.scratch_child("_increment") as scratch_dir:
            staged_df = materialize(batch_df, "rows", scratch_dir)
            siren = coalesce(f"statement.{SIREN}", f"company.{SIREN}").alias(SIREN)
            if not staged_df.isEmpty():
                self._rebuild(staged_df, staged_df.select(siren).distinct())

    def _rebuild(self, batch_df: DataFrame, touched: DataFrame | None) -> None:
        keys_by_entity = {"statement": STATEMENT_KEY, "company": [SIREN]}

        def upsert_state(entity: str) -> DataFrame:
            state_table = KeyedTable(self.table.location / f"_{entity}")
            updates_df = batch_df.filter(isnotnull(entity)).select(f"{entity}.*")
            _upsert_latest_records(state_table, updates_df, keys_by_entity[entity])
            return state_table.read(touched)

        statements, companies = run_concurrently(
            self.table.location.spark, upsert_state, keys_by_entity
        )
        self.table.replace(build_mart(statements, label_companies(companies)), touched)


def _upsert_latest_records(
    table: KeyedTable, updates_df: DataFrame, key_cols: Sequence[str]
) -> None:
    if not table.exists():
        table.replace(latest_per_key(updates_df, key_cols))
    elif not updates_df.isEmpty():
        sirens_df = updates_df.select(SIREN).distinct()
        table.replace(
            latest_per_key(
                union_by_name([table.read(sirens_df), updates_df]), key_cols
            ),
            sirens_df,
        )


def stream_upsert_statements(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process new statement history files and return the current statements."""
    live_statements = LiveStatements(Warehouse(work_folder(spark, work_dir)))
    live_statements.follow(
        stream_history(spark, data_dir, STATEMENTS_SOURCE)
    ).awaitTermination()
    return live_statements.table.read()


def stream_company_mart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process new files from both histories and return the current mart's headline columns."""
    live_mart = LiveMart(Warehouse(work_folder(spark, work_dir)))
    live_mart.follow(
        stream_history(spark, data_dir, STATEMENTS_SOURCE),
        stream_history(spark, data_dir, REGISTER_SOURCE),
    ).awaitTermination()
    return live_mart.table.read().select(*HEADLINE_COLUMNS)
