"""Test sharing warehouse tables with external tools and reclaiming storage."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from bilanlake.ingest.loading import bootstrap_warehouse
from bilanlake.maintenance.retention import reclaim
from bilanlake.maintenance.sharing import SharedTables
from bilanlake.plans.publishing import (
    MART_VIEW,
    STATEMENTS_VIEW,
    attach_published_views,
    publish,
)
from bilanlake.sources.warehouse import NamingConfig, Warehouse
from tests.rows import (
    DECEMBER,
    MARCH,
    NOVEMBER,
    assert_same_table,
    company,
    to_source_rows,
    register,
    statement,
    statements,
    values,
)

REVENUE = "chiffre_d_affaires"


def load(warehouse, batch, revenue, **extra_columns):
    statements_df = statements(warehouse.spark, statement(revenue=revenue))
    register_df = register(warehouse.spark, company()).withColumns(extra_columns)
    warehouse.history("ratios_inpi").load(to_source_rows(statements_df), batch)
    warehouse.history("stock_entreprises").load(to_source_rows(register_df), batch)


def read_column_with_pyarrow(location, column):
    return sorted(pq.read_table(location.uri)[column].to_pylist(), key=str)


def test_external_reader_sees_current_rows_without_duplicates(folder):
    warehouse = Warehouse(
        folder, NamingConfig("all_{source}", "tidy_{source}", "loaded_at", "loaded_on")
    )
    shared = SharedTables(warehouse)

    def load_and_publish(*load_args, **extra_columns):
        load(warehouse, *load_args, **extra_columns)
        shared.update_histories()
        publish(warehouse, store=shared.store_views)
        return set(Path(shared.history("ratios_inpi").uri).glob("*=2025-11*/*"))

    november_files = load_and_publish(NOVEMBER, 1)
    load_and_publish(MARCH, 2)
    assert load_and_publish(MARCH, 3, mission=lit("O")) == november_files

    assert read_column_with_pyarrow(folder / "shared/all_ratios_inpi", REVENUE) == [
        1,
        3,
    ]
    assert read_column_with_pyarrow(
        folder / "shared/all_stock_entreprises", "mission"
    ) == [None, "O"]
    assert (
        read_column_with_pyarrow(folder / "shared/all_stock_entreprises", "loaded_on")[
            1
        ]
        == MARCH.date()
    )
    assert read_column_with_pyarrow(
        folder / "shared/published/tidy_ratios_inpi", REVENUE
    ) == [3]
    assert pq.read_table((folder / "shared/published/company_mart").uri).shape == (
        1,
        61,
    )


def test_failed_publish_leaves_tables_and_views_unchanged(spark, warehouse):
    shared = SharedTables(warehouse)
    load(warehouse, NOVEMBER, 1)
    publish(warehouse, store=shared.store_views)
    load(warehouse, MARCH, 2)

    def store_with_failing_mart(views):
        failure = raise_error("executor lost").cast("string")
        shared.store_views(
            views | {MART_VIEW: views[MART_VIEW].withColumn("siren", failure)}
        )

    with pytest.raises(Exception, match="executor lost"):
        publish(warehouse, store=store_with_failing_mart)
    for view in (STATEMENTS_VIEW, MART_VIEW):
        assert read_column_with_pyarrow(shared.published(view), REVENUE) == [1]
        assert values(spark.table(view), REVENUE) == [1]
    assert attach_published_views(warehouse).snapshot == NOVEMBER


def test_publish_scans_statement_history_once(warehouse, monkeypatch):
    load(warehouse, NOVEMBER, 1)
    original_write = DataFrameWriter.parquet
    tables_scanning_history = []

    def spy_on_write(writer, path):
        if any("/ratios_inpi_raw/" in file for file in writer._df.inputFiles()):
            tables_scanning_history.append(Path(path).name)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    publish(warehouse, store=SharedTables(warehouse).store_views)
    assert tables_scanning_history == ["ratios_inpi_clean"]


@pytest.mark.parametrize("data", ["awkward_dir", "unstamped_dir", "empty_dir"])
def test_shared_tables_match_views_for_null_duplicate_and_empty_input(
    spark, warehouse, request, data
):
    bootstrap_warehouse(warehouse, request.getfixturevalue(data))
    shared = SharedTables(warehouse)
    publish(warehouse, store=shared.store_views)
    for view in (STATEMENTS_VIEW, MART_VIEW):
        stored_df = spark.read.parquet(shared.published(view).pattern)
        assert_same_table(stored_df.toArrow(), spark.table(view).toArrow())


@pytest.mark.parametrize(
    "alter",
    [
        lambda df: df.filter(f"{REVENUE} > 1"),
        lambda df: df.withColumnRenamed("siren", "id"),
    ],
    ids=["filtered", "renamed"],
)
def test_store_views_preserves_mart_transformations(spark, warehouse, alter):
    shared = SharedTables(warehouse)
    load(warehouse, NOVEMBER, 1)

    def store_with_altered_mart(views):
        shared.store_views(views | {MART_VIEW: alter(views[MART_VIEW])})

    publish(warehouse, store=store_with_altered_mart)
    stored_df = spark.read.parquet(shared.published(MART_VIEW).pattern)
    assert_same_table(stored_df.toArrow(), alter(spark.table(MART_VIEW)).toArrow())


def test_clean_tables_are_not_published_if_mart_write_fails(warehouse, monkeypatch):
    shared = SharedTables(warehouse)
    original_write = DataFrameWriter.parquet
    load(warehouse, NOVEMBER, 1)
    publish(warehouse, store=shared.store_views)
    load(warehouse, MARCH, 2)

    def fail_mart_write(writer, path):
        if Path(path).name == "company_mart":
            raise OSError("disk full")  # Simulated failure.
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_mart_write)
    with pytest.raises(OSError, match="disk full"):
        publish(warehouse, store=shared.store_views)
    for view in (STATEMENTS_VIEW, MART_VIEW):
        assert read_column_with_pyarrow(shared.published(view), REVENUE) == [1]
    assert not shared.root.glob("_draft*")


@pytest.fixture
def crowded(spark, warehouse):
    """Return a warehouse populated for retention tests, with rows identified by revenue.

    Rows 1 and 2 are superseded, 3 has a null key, 4 to 6 are the latest versions of their keys,
    and 7 is in the published snapshot.
    """
    history = warehouse.history("ratios_inpi")
    history.load_stamped(
        statements(
            spark,
            statement(at=None, revenue=1),
            statement(at=NOVEMBER, revenue=2),
            statement(None, at=NOVEMBER, revenue=3),
            statement("unstamped", at=None, revenue=4),
            *[statement("withdrawn", at=NOVEMBER, revenue=5)] * 2,
        ).withColumn("gained", lit("O"))
    )
    load(warehouse, MARCH, 6)
    load(warehouse, DECEMBER, 7)
    publish(warehouse, DECEMBER.isoformat())
    return warehouse


def test_reclaim_retains_latest_records_and_published_snapshot(spark, crowded):
    history = crowded.history("ratios_inpi")
    result = reclaim(crowded)
    counts = values(
        result.counts.filter("table_name = 'ratios_inpi_raw'").drop("table_name")
    )
    assert counts == [(NOVEMBER, 4, 1), (DECEMBER, 1, 1), (MARCH, 1, 1), (None, 2, 1)]
    assert values(history.read(), REVENUE, "gained") == [
        (4, "O"),
        (5, "O"),
        (6, None),
        (7, None),
    ]
    assert history.table.versions() == [2, 3, 4] and not result.leftovers
    assert values(spark.table(MART_VIEW), REVENUE) == [7]

    assert reclaim(crowded).counts.filter("rows_after != rows_before").isEmpty()
    assert history.table.versions() == [2, 3, 4]


def test_reclaim_with_keep_all_deletes_only_unreferenced_versions(spark, crowded):
    load(crowded, DECEMBER, 8)
    load(crowded, MARCH, 9)
    assert (
        reclaim(crowded, keep_all=True)
        .counts.filter("rows_after != rows_before")
        .isEmpty()
    )
    assert crowded.history("ratios_inpi").table.versions() == [1, 3, 4, 5]
    attach_published_views(crowded)
    assert values(spark.table(MART_VIEW), REVENUE) == [7]


def test_reclaim_reports_but_does_not_delete_directories_from_other_runs(
    crowded, folder
):
    shutil.copytree(crowded.root.uri, (folder / "inherited").uri)
    (leftover,) = reclaim(Warehouse(folder / "inherited")).leftovers
    assert (
        leftover.endswith("ratios_inpi_raw/version=000001") and Path(leftover).exists()
    )
