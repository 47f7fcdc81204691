"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from bilanlake.cli import main
from bilanlake.settings import read_settings
from tests import awkward_data
from tests.rows import MARCH, company, statement, values


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner for a small deployment that checks the exit code and returns stdout."""
    awkward_data.write_table(tmp_path / "a.parquet", "ratios_inpi", [statement()] * 2)
    awkward_data.write_table(tmp_path / "b.parquet", "stock_entreprises", [company()])
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        landing = "{tmp_path}/landing"
        warehouse = "{tmp_path}/warehouse"
        raw_folder = "snapshots"
        share_tables = true
        naming = {{ history_table = "all_{{source}}", timestamp_column = "loaded_at" }}
        export_columns = ["siren", "signal_risque"]
        sources = [
            {{ name = "ratios_inpi", url = "{tmp_path}/a.parquet" }},
            {{ name = "stock_entreprises", url = "{tmp_path}/b.parquet" }},
        ]
        """)

    def run(*args, exit_code=0):
        assert main(["--settings", str(settings_path), *args]) == exit_code
        return capsys.readouterr().out

    return run


def test_individual_steps_then_full_refresh(spark, command):
    assert "2026-01-05_02-00-00.parquet" in command(
        "land", "--at", "2026-01-05T03:00:00+01:00"
    )
    assert "not_loaded" in command("reconcile")
    assert "2026-01-05_02-00-00" in command("load", "--date", "2026-01")
    assert "published: 2026-01-05 02:00:00" in command("publish")

    assert command("refresh", "--at", "2026-02-02").split().count("succeeded") == 3
    assert "2026-01-05" not in command("batches", "--month", "2026-02")
    assert command("snapshots").count("ratios_inpi") == 2
    assert "mart_rows" in command("overview")
    assert "2026-02-02" in command("sql", "SELECT extraction_date FROM v_company_mart")
    assert "summarise_results: Revenue" in command("reports")
    assert "Commerce, transport & tourisme" in command("report", "summarise_results")

    export_path = command("export").splitlines()[-1].removeprefix("v_company_mart: ")
    assert values(spark.read.parquet(export_path)) == [("000000001", "OK")]
    retained_path = command("retain").splitlines()[0].removeprefix("ratios_inpi: ")
    assert spark.read.parquet(retained_path).count() == 1

    load_count_query = (
        "SELECT concat('loads=', count(DISTINCT loaded_at)) FROM all_ratios_inpi"
    )
    assert "loads=2" in command("sql", load_count_query)
    assert "all_ratios_inpi" in command("reclaim")
    assert "loads=1" in command("sql", load_count_query)


def test_failures_return_nonzero_exit_code(command):
    assert "land: failed" in command("refresh", "--source", "unknown", exit_code=1)
    assert "load: failed" in command("refresh", "--skip-landing", exit_code=1)
    for args in (
        ["land", "--source", "unknown"],
        ["load"],
        ["publish"],
        ["export"],
        ["run", "x", "."],
    ):
        command(*args, exit_code=1)
    command("land")
    command("ingest")
    command("publish", "--snapshot", "2020-01-01", "--strict", exit_code=1)
    command("publish", "--snapshot", "2020-01-01")


def test_jobs_run_on_a_data_folder(spark, command, awkward_dir, tmp_path):
    assert "mart_funnel: The latest mart's row count" in command("jobs")
    assert "deduplicated" in command("run", "mart_funnel", awkward_dir)
    command("run", "mart_funnel", awkward_dir, "--output", str(tmp_path / "funnel"))
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 7
    assert "2030-01-02" in command(
        "run", "stamp_lineage", awkward_dir, "--at", "2030-01-02", "--rows", "9999"
    )
    command("run", "mart_funnel", awkward_dir, "--at", "2030-01-02", exit_code=1)
    command("adopt", awkward_dir)
    assert "published: 2026-03-08" in command("publish")


def test_jobs_default_to_current_time_and_latest_snapshot(
    spark, command, awkward_dir, tmp_path
):
    for _ in range(2):
        command(
            "run", "full_refresh", awkward_dir, "--work-dir", str(tmp_path / "work")
        )
    assert len(list(tmp_path.glob("work/landing/raw_data/*/ratios_inpi__*"))) == 2
    command("run", "publish_views", awkward_dir)
    assert set(values(spark.table("v_ratios_cleaned"), "extraction_timestamp")) == {
        MARCH
    }


def test_settings_are_validated(tmp_path):
    example = Path(__file__).parents[1] / "bilanlake.example.toml"
    assert [source.file_format for source in read_settings(example).sources] == [
        "parquet",
        "csv",
    ]
    (tmp_path / "typo.toml").write_text(
        example.read_text().replace("keep_all_versions", "keep_al")
    )
    with pytest.raises(ValueError, match="keep_al"):
        read_settings(tmp_path / "typo.toml")
