"""Test that stored tables stay consistent under failed, repeated and overlapping operations."""

import random

import pytest
from pyspark.sql.functions import col, isnotnull, lit, raise_error, when

from bilanlake.maintenance.exports import (
    MART_TABLE,
    export_mart,
    store_clean,
    store_clean_tables,
)
from bilanlake.maintenance.merges import (
    CurrentRegister,
    merge_statements,
    sync_register,
    upsert_statements,
)
from bilanlake.maintenance.retention import apply_retention, retain_latest_companies
from bilanlake.operators.reports import create_report_df
from bilanlake.plans.cleaning import clean_statements
from bilanlake.plans.mart import full_mart
from bilanlake.sources import keyed
from bilanlake.sources.datasets import read_statements
from bilanlake.sources.tables import Table
from bilanlake.sources.warehouse import Warehouse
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


def with_executor_failure(df, column):
    """Return a DataFrame that raises on the executors for any non-null value in the column."""
    return df.withColumn(
        column,
        when(isnotnull(column), raise_error("executor lost")).otherwise(col(column)),
    )


def test_failed_write_preserves_existing_data(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(with_executor_failure(spark.range(9), "id"))
    assert values(table.read(), "id") == [0, 1, 2]


def test_self_overwrite_does_not_affect_existing_reader(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.filter("id > 1"))
    assert (values(original_df, "id"), values(table.read(), "id")) == ([0, 1, 2], [2])


def test_table_name_is_escaped_to_prevent_path_traversal(warehouse):
    assert (
        warehouse.location("../elsewhere").uri == f"{warehouse.root.uri}/..%2Felsewhere"
    )


def test_reloading_a_batch_replaces_only_that_batch(spark, warehouse):
    history = warehouse.history("ratios_inpi")
    assert (history.snapshots(), history.read().count()) == ([], 0)
    history.load_stamped(statements(spark, statement(at=None, revenue=0)))
    for batch, revenue in ((NOVEMBER, 1), (MARCH, 2), (NOVEMBER, 3)):
        history.load(
            to_source_rows(statements(spark, statement(revenue=revenue))), batch
        )
    loaded = values(
        history.read(), "chiffre_d_affaires", "extraction_timestamp", "extraction_date"
    )
    assert loaded == [
        (0, None, None),
        (2, MARCH, MARCH.date()),
        (3, NOVEMBER, NOVEMBER.date()),
    ]

    history.load(to_source_rows(statements(spark)), MARCH)
    assert history.snapshots() == [NOVEMBER]
    assert values(history.read(), "chiffre_d_affaires") == [0, 3]


def test_loading_into_adopted_table_preserves_original_files(spark, folder, warehouse):
    existing_dir = folder / "existing"
    rows = [
        statement(at=ts, revenue=i) for i, ts in enumerate((None, NOVEMBER, DECEMBER))
    ]
    statements(spark, *rows).write.parquet(existing_dir.uri)
    original_files = sorted(existing_dir.glob("*"))
    history = warehouse.history("ratios_inpi")
    history.adopt(existing_dir)
    adopted_version = history.version()
    history.load(
        to_source_rows(statements(spark, statement(revenue=7))).withColumn(
            "new", lit("x")
        ),
        DECEMBER,
    )
    history.load(to_source_rows(statements(spark, statement(revenue=8))), MARCH)
    history.adopt(existing_dir)

    assert history.snapshots() == [NOVEMBER, DECEMBER, MARCH]
    assert values(history.read(), "chiffre_d_affaires", "new") == [
        (0, None),
        (1, None),
        (7, "x"),
        (8, None),
    ]
    for ts, revenue in ((NOVEMBER, 1), (DECEMBER, 7), (MARCH, 8)):
        assert values(history.read(ts), "chiffre_d_affaires") == [revenue]
    assert values(history.read(version=adopted_version), "chiffre_d_affaires") == [
        0,
        1,
        2,
    ]
    assert sorted(existing_dir.glob("*")) == original_files
    with pytest.raises(FileExistsError):
        history.adopt(folder / "another")


def test_snapshot_read_prunes_other_snapshots(spark, warehouse):
    history = warehouse.history("ratios_inpi")
    history.load_stamped(
        statements(spark, statement(at=NOVEMBER), statement(at=DECEMBER))
    )
    (file,) = history.read(NOVEMBER).inputFiles()
    assert "2025-11-03_09-15-00" in file


def test_schema_evolution_matches_columns_by_name_and_preserves_types(spark, warehouse):
    source_df = to_source_rows(register(spark, company()))
    warehouse.history("stock_entreprises").load(source_df, NOVEMBER)
    evolved_df = (
        source_df.select(source_df.columns[::-1])
        .withColumn("categorieJuridiqueUniteLegale", lit("1000"))
        .withColumn("employees", lit(7))
    )
    warehouse.history("stock_entreprises").load(evolved_df, DECEMBER)
    warehouse.history("stock_entreprises").load(source_df, MARCH)

    stored_df = Warehouse(warehouse.root).history("stock_entreprises").read()
    assert stored_df.dtypes == [*register(spark).dtypes, ("employees", "int")]
    assert values(
        stored_df, "extraction_timestamp", "categoriejuridiqueunitelegale", "employees"
    ) == [
        (NOVEMBER, 5710, None),
        (DECEMBER, 1000, 7),
        (MARCH, 5710, None),
    ]


@pytest.mark.parametrize("job", [store_clean_tables, export_mart])
def test_export_jobs_are_idempotent(spark, awkward_dir, folder, job):
    first_result = job(spark, awkward_dir, folder.uri).toArrow()
    assert_same_table(job(spark, awkward_dir, folder.uri).toArrow(), first_result)


def test_export_includes_all_columns_unless_given_an_allowlist(
    spark, awkward_dir, warehouse
):
    export_mart(spark, awkward_dir, warehouse.root.uri)
    assert len(warehouse.table(MART_TABLE).schema()) == 61
    export_mart(
        spark,
        awkward_dir,
        warehouse.root.uri,
        allowed=["signal_risque", "SIREN", "unknown"],
    )
    assert warehouse.table(MART_TABLE).schema().names == ["signal_risque", "siren"]


def test_retention_respects_keep_all_and_is_idempotent(spark, awkward_dir, warehouse):
    raw_df = read_statements(spark, awkward_dir)
    full_df = apply_retention(warehouse, "ratios_inpi", raw_df, keep_all=True).read()
    assert_same_table(full_df.toArrow(), raw_df.toArrow())
    pruned_df = apply_retention(warehouse, "ratios_inpi", raw_df).read()
    assert_same_table(
        apply_retention(warehouse, "ratios_inpi", pruned_df).read().toArrow(),
        pruned_df.toArrow(),
    )


def test_upsert_and_register_sync_are_idempotent(spark, awkward_dir, folder):
    first_df = upsert_statements(spark, awkward_dir, folder.uri)
    second_df = upsert_statements(spark, awkward_dir, folder.uri)
    assert set(values(first_df, "outcome")) == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert set(values(second_df, "outcome")) == {"unchanged", "kept"}
    assert_same_table(
        second_df.drop("outcome").toArrow(), first_df.drop("outcome").toArrow()
    )

    assert not sync_register(spark, awkward_dir, folder.uri).isEmpty()
    assert sync_register(spark, awkward_dir, folder.uri).isEmpty()


def test_failed_merge_leaves_table_readable(spark, warehouse):
    table = warehouse.table("statements")
    table.replace(clean_statements(statements(spark, statement(revenue=1))))
    with pytest.raises(Exception, match="executor lost"):
        merge_statements(
            table,
            with_executor_failure(
                to_source_rows(statements(spark, statement(revenue=2))), "ebe"
            ),
            MARCH,
        )
    assert values(table.read(), "chiffre_d_affaires") == [1]


def test_retried_sync_logs_each_change_once(spark, warehouse, monkeypatch):
    current = CurrentRegister(warehouse)
    current.start_from(
        register(spark, company("old"), company("same"), company("moved"))
    )
    source_df = to_source_rows(
        register(
            spark, company("new"), company("same"), company("moved", activity=None)
        )
    )

    def fail_replace(*_args):
        raise OSError("stopped after the log was written")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_replace)
        current.synchronise(source_df)
    assert values(current.table.read(), "siren") == ["moved", "old", "same"]

    current.synchronise(source_df)
    assert values(current.table.read()) == values(source_df)
    changes = values(current.changes.read(), "siren", "outcome")
    assert changes == [("moved", "updated"), ("new", "inserted"), ("old", "deleted")]


def test_clean_tables_are_updated_atomically(spark, warehouse):
    store_clean(warehouse, spark.range(1), spark.range(1))
    with pytest.raises(Exception, match="executor lost"):
        store_clean(
            warehouse, spark.range(2), with_executor_failure(spark.range(2), "id")
        )
    assert values(warehouse.clean("ratios_inpi").read(), "id") == [0]


def test_added_history_columns_propagate_to_retention_and_mart(spark, tmp_path):
    histories = {
        "ratios_inpi_raw": statements(spark, statement("a"), statement("b")),
        "stock_entreprises_raw": register(spark, company("a"), company("b")),
    }
    for name, df in histories.items():
        path = str(tmp_path / f"{name}.parquet")
        df.filter("siren = 'a'").write.parquet(path)
        df.filter("siren = 'b'").withColumn("gained", lit("O")).write.parquet(
            path, "append"
        )
    for job in (retain_latest_companies, full_mart):
        assert values(job(spark, str(tmp_path)), "siren", "gained") == [
            ("a", None),
            ("b", "O"),
        ]


def test_keyed_table_part_count_stays_bounded_across_writes(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 100)
    table = keyed.KeyedTable(folder)
    rng = random.Random(4)
    table.replace(spark.range(1000).selectExpr("string(id) AS siren", "0 AS edition"))
    (base,) = table.parts()
    expected = dict.fromkeys(map(str, range(1000)), 0)
    for revision in range(1, 51):
        upserted_key, deleted_key = map(str, rng.sample(range(30), 2))
        keys_df = create_report_df(
            spark, "siren string", [(upserted_key,), (deleted_key,)]
        )
        upsert_df = create_report_df(
            spark, "siren string, edition int", [(upserted_key, revision)]
        )
        table.replace(upsert_df, keys_df)
        expected[upserted_key] = revision
        expected.pop(deleted_key, None)
        assert table.parts()[0] == base and len(table.parts()) <= keyed.MAX_PARTS

    assert values(table.read()) == sorted(expected.items())
    assert len(folder.glob("version=*")) <= keyed.GRACE_WRITES + 2 * keyed.MAX_PARTS
    assert values(table.read(keys_df)) == [(upserted_key, 50)]
    base_files = [
        path
        for path in table.read(keys_df).inputFiles()
        if f"={base.version:06d}/" in path
    ]
    assert base.buckets == 10 and 1 <= len(base_files) <= 2
