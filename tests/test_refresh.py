"""Test landing, loading and publishing on a real filesystem, including operational failures."""

import json
import math
from dataclasses import replace
from pathlib import Path

import pytest

from bilanlake.ingest.landing import UnknownSource, land_sources, build_landing_report
from bilanlake.ingest.loading import load_batch, build_load_report
from bilanlake.ingest.refresh import RefreshFailed, full_refresh, refresh
from bilanlake.operators.columns import conform_to_schema
from bilanlake.plans.publishing import (
    MART_VIEW,
    attach_published_views,
    last_publication,
    publish,
)
from bilanlake.plans.snapshots import UnknownSnapshot
from bilanlake.sources.formats import Source
from bilanlake.sources.location import Location
from bilanlake.sources.warehouse import Warehouse
from tests import awkward_data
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

REGISTER_LINE = "000000001;PME;A;5710;47.11B;NAFRev2;N;11"


@pytest.fixture
def sources(tmp_path):
    """Create two single-row sources: one Parquet, one CSV with the publisher's column names."""
    awkward_data.write_table(tmp_path / "statements", "ratios_inpi", [statement()])
    (tmp_path / "register.CSV").write_text(
        "trancheEffectifsUniteLegale,siren,categorieEntreprise,etatAdministratifUniteLegale,"
        "categorieJuridiqueUniteLegale,activitePrincipaleUniteLegale,nomUniteLegale,"
        "nomenclatureActivitePrincipaleUniteLegale,economieSocialeSolidaireUniteLegale\n"
        '01,000000001,PME,A,5710,01.11Z,"",NAFRev2,N\n'
    )
    return [
        Source("ratios_inpi", str(tmp_path / "statements"), format="Parquet"),
        Source("stock_entreprises", str(tmp_path / "register.CSV"), format="csv"),
    ]


def land_revenue(spark, zone, batch, revenue):
    zone.put(
        to_source_rows(statements(spark, statement(revenue=revenue))),
        "ratios_inpi",
        batch,
    )


def write_file(zone, path, text="Not a snapshot; made up for the test."):
    file = Path(zone.root.uri, "raw_data", path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text)


@pytest.mark.parametrize(
    ("url", "declared", "expected"),
    [
        ("a/PARQUET?from=csv", None, "parquet"),
        ("a.CSV", None, "csv"),
        ("a", None, "parquet"),
        ("a.csv", "JSON", "json"),
    ],
)
def test_format_is_declared_or_inferred(url, declared, expected):
    assert Source("any", url, format=declared).file_format == expected


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_landing_round_trip_is_lossless(spark, zone, file_format):
    strings = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf\r",
        "\\",
        "é😀",
        "#",
        "null",
    ]
    numbers = [math.nan, math.inf, -math.inf, 1e-300, 0.1, None]
    rows = [
        statement(text, confidentiality=text, marge_ebe=number, ebit=None)
        for text in strings
        for number in numbers
    ]
    source_df = to_source_rows(statements(spark, *rows, *rows, {}))
    landed_df = zone.read(zone.put(source_df, "Dépôts régionaux", MARCH, file_format))
    assert_same_table(
        conform_to_schema(landed_df, source_df.schema).toArrow(), source_df.toArrow()
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_empty_snapshot_can_be_landed(spark, zone, file_format):
    path = zone.put(
        to_source_rows(statements(spark)), "ratios_inpi", MARCH, file_format
    )
    assert zone.read(path).count() == 0


def text_sources(folder, json_lines, csv_lines):
    (folder / "flux").write_text("\n".join(json_lines))
    (folder / "stock").write_text("\n".join(csv_lines))
    schema = ", ".join(f"{name} string" for name in list(company())[:8])
    return [
        Source("ratios_inpi", str(folder / "flux"), format="json"),
        Source(
            "stock_entreprises",
            f"{folder}/stock",
            format="csv",
            schema=schema,
            delimiter=";",
        ),
    ]


def test_text_sources_are_cast_and_malformed_lines_quarantined(
    spark, zone, warehouse, tmp_path
):
    # The malformed lines are synthetic test data.
    wide_line = "x;" * 21_000
    truncated_line = '{"siren": "0'
    valid_line = json.dumps(statement(revenue=2**40), default=str)
    sources = text_sources(
        tmp_path,
        [truncated_line, valid_line],
        ["siren;size", wide_line, REGISTER_LINE, ""],
    )
    for _ in range(2):
        report = refresh(zone, warehouse, sources, batch=MARCH)
        assert [landing.lines_rejected for landing in report.landings] == [1, 1]
        assert [load.rows_loaded for load in report.load.sources] == [1, 1]

    mart_rows = values(
        spark.table(MART_VIEW), "siren", "chiffre_d_affaires", "extraction_timestamp"
    )
    assert mart_rows == [("000000001", 2**40, MARCH)]
    assert [
        values(zone.read(path)) for path in values(zone.quarantine.scan(), "path")
    ] == [
        [("ratios_inpi", "2026-03-08_02-30-00", truncated_line)],
        [("stock_entreprises", "2026-03-08_02-30-00", wide_line)],
    ]


def test_text_source_missing_required_column_is_not_landed(zone, tmp_path):
    def try_land(statement_row, register_line, batch):
        sources = text_sources(
            tmp_path, [json.dumps(statement_row, default=str)], [register_line]
        )
        return [landing.succeeded for landing in land_sources(zone, sources, batch)]

    without_ebe = {name: value for name, value in statement().items() if name != "ebe"}
    assert try_land(without_ebe, REGISTER_LINE.replace(";", ","), NOVEMBER) == [
        False,
        False,
    ]
    assert zone.scan().isEmpty()
    assert try_land(statement(ebe=None), ";" * 7, MARCH) == [True, True]


def test_file_missing_required_column_is_not_loaded(zone, warehouse, sources, tmp_path):
    refresh(zone, warehouse, sources, batch=NOVEMBER).raise_on_failure()
    history = warehouse.history("stock_entreprises")
    before = history.read().toArrow()
    csv_path = tmp_path / "register.CSV"
    csv_path.write_text(csv_path.read_text().replace(",", ";"))
    assert refresh(zone, warehouse, sources, batch=DECEMBER).stages["load"] == "failed"
    assert (
        history.read().toArrow() == before
        and attach_published_views(warehouse).snapshot == NOVEMBER
    )

    corrected_sources = [sources[0], replace(sources[1], delimiter=";")]
    assert refresh(zone, warehouse, corrected_sources, batch=MARCH).succeeded


def test_failed_source_leaves_no_output_and_does_not_block_others(
    zone, sources, tmp_path
):
    (tmp_path / "ragged").write_text("a,b\n1,2\n1,2,3\n")
    extra_sources = [
        Source("missing", str(tmp_path / "nowhere")),
        Source("ragged", str(tmp_path / "ragged"), format="csv"),
        Source("odd_format", sources[0].url, format="xml"),
        Source("../escape", sources[0].url),
        Source("inactive", sources[0].url, active=False),
    ]
    landings = land_sources(zone, extra_sources + sources, MARCH)
    outcomes = values(build_landing_report(zone, landings), "succeeded", "row_count")
    assert outcomes == [(False, None)] * 4 + [(True, 1)] * 2
    assert sorted(zone.root.glob("raw_data/*/*")) == [
        "raw_data/2026-03/ratios_inpi__2026-03-08_02-30-00.parquet",
        "raw_data/2026-03/stock_entreprises__2026-03-08_02-30-00.csv",
    ]


def test_single_source_can_be_landed_and_converted_to_parquet(zone, sources):
    with pytest.raises(UnknownSource):
        land_sources(zone, sources, MARCH, only="unknown")
    assert zone.scan().isEmpty()
    (landing,) = land_sources(
        zone, sources, MARCH, only="stock_entreprises", to_parquet=True
    )
    assert values(zone.scan(), "path") == [landing.path] and landing.path.endswith(
        ".parquet"
    )
    assert values(
        zone.read(landing.path), "siren", "categoriejuridiqueunitelegale"
    ) == [("000000001", 5710)]


def test_scan_groups_part_files_by_snapshot_and_lists_other_files(spark, zone):
    path = zone.put(spark.range(100, numPartitions=3), "numbers", NOVEMBER)
    write_file(zone, "2025-12/notes é.txt", "four")
    (zone.root / "raw_data/2024-01").make_folder()
    part_sizes = [
        file.stat().st_size for file in Path(zone.root.uri, path).glob("part-*")
    ]
    assert len(part_sizes) == 3
    assert values(zone.scan(), "path", "size_bytes") == [
        (path, sum(part_sizes)),
        ("raw_data/2025-12/notes é.txt", 4),
    ]
    assert values(zone.scan("2025-11"), "path") == [path]
    assert zone.scan("2024-01").isEmpty() and zone.scan("1999-01").isEmpty()


@pytest.mark.parametrize(
    ("asked", "expected"),
    [
        ({}, [3]),
        ({"date": "2025"}, [2]),
        ({"date": "2025-11"}, [1]),
        ({"date": "2025-12-03"}, [2]),
        ({"batch_id": "2025-11-03_09-15-00", "date": "2026-03"}, [1]),
        ({"batch_id": "2025-11-03_09-15-01"}, []),
        ({"date": "2025-12-04"}, []),
        ({"date": "garbage"}, []),
    ],
)
def test_load_selects_requested_batch_without_fallback(
    spark, zone, warehouse, caplog, asked, expected
):
    for revenue, batch in enumerate((NOVEMBER, DECEMBER, MARCH), start=1):
        land_revenue(spark, zone, batch, revenue)
    write_file(zone, "2026-03/ratios_inpi__2026-03-32_00-00-00.parquet")
    assert load_batch(zone, warehouse, **asked).succeeded == bool(expected)
    assert (
        values(warehouse.history("ratios_inpi").read(), "chiffre_d_affaires")
        == expected
    )
    assert asked or "malformed name" in caplog.text


def test_load_attempts_every_source_and_fails_if_any_fails(spark, zone, warehouse):
    assert values(build_load_report(warehouse, load_batch(zone, warehouse))) == [
        (None, None, 0, 0, False)
    ]
    land_revenue(spark, zone, MARCH, 1)
    zone.put(
        to_source_rows(statements(spark, statement(revenue=2))),
        "ratios_inpi",
        MARCH,
        "csv",
    )
    write_file(zone, "2026-03/broken__2026-03-08_02-30-00.parquet")
    report_df = build_load_report(warehouse, load_batch(zone, warehouse))
    assert values(report_df, "source", "rows_loaded", "succeeded") == [
        ("broken", 0, False),
        ("ratios_inpi", 2, False),
    ]


def test_empty_file_fails_batch(spark, zone, warehouse):
    land_revenue(spark, zone, MARCH, 1)
    write_file(zone, "2026-03/stock_entreprises__2026-03-08_02-30-00.parquet", "")
    assert not load_batch(zone, warehouse).succeeded


def test_batch_with_only_empty_files_is_not_skipped(zone, warehouse, sources):
    land_sources(zone, sources, MARCH.replace(day=1))
    file_names = [
        f"{source.name}__2026-03-08_02-30-00.{source.file_format}" for source in sources
    ]
    for name in file_names:
        write_file(zone, f"2026-03/{name}", "")
    empty_paths = values(zone.scan().filter("size_bytes = 0"), "path")
    assert empty_paths == [f"raw_data/2026-03/{name}" for name in file_names]
    for batch_filter in ({}, {"date": "2026-03"}):
        load = load_batch(zone, warehouse, **batch_filter)
        assert (load.batch_id, load.succeeded) == ("2026-03-08_02-30-00", False)
    assert (
        refresh(zone, warehouse, sources, skip_landing=True).stages["load"] == "failed"
    )
    assert last_publication(warehouse) is None


def test_batch_discovery_does_not_list_snapshot_contents(zone, sources, monkeypatch):
    land_sources(zone, sources, MARCH)
    list_entries, listed_uris = Location.entries, []
    monkeypatch.setattr(
        Location,
        "entries",
        lambda loc: listed_uris.append(loc.uri) or list_entries(loc),
    )
    assert list(zone.batches()) == ["2026-03-08_02-30-00"]
    assert [Path(uri).name for uri in listed_uris] == ["raw_data", "2026-03"]


def test_refresh_publishes_queryable_sql_views(spark, zone, warehouse, sources):
    report = refresh(zone, warehouse, sources, batch=MARCH)
    assert list(report.stages.values()) == ["succeeded"] * 3
    joined_df = spark.sql(
        f"SELECT siren, m.categorie_effectif, r.extraction_timestamp FROM {MART_VIEW} m"
        " JOIN v_ratios_cleaned r USING (siren) JOIN v_stock_cleaned USING (siren)"
    )
    assert values(joined_df) == [("000000001", "1 à 9 salariés", MARCH)]
    assert len(spark.table(MART_VIEW).columns) == 61


def test_failed_stage_aborts_refresh_before_publishing(spark, zone, warehouse, sources):
    refresh(zone, warehouse, sources, batch=NOVEMBER).raise_on_failure()
    report = refresh(
        zone,
        warehouse,
        [sources[0], Source("stock_entreprises", "/nowhere")],
        batch=MARCH,
    )
    assert list(report.stages.values()) == ["failed", "not reached", "not reached"]

    report = refresh(zone, warehouse, sources, skip_landing=True)
    assert list(report.stages.values()) == ["skipped", "failed", "not reached"]

    write_file(zone, "2026-03/stock_entreprises__2026-03-08_02-30-00.parquet")
    report = refresh(zone, warehouse, skip_landing=True)
    assert list(report.stages.values()) == ["skipped", "failed", "not reached"]
    with pytest.raises(RefreshFailed, match="stock_entreprises"):
        report.raise_on_failure()
    assert values(spark.table(MART_VIEW), "extraction_timestamp") == [NOVEMBER]
    assert attach_published_views(warehouse).snapshot == NOVEMBER


def test_snapshot_option_pins_views_without_affecting_load(zone, warehouse, sources):
    refresh(zone, warehouse, sources, batch=NOVEMBER)
    report = refresh(
        zone, warehouse, sources, batch=DECEMBER, snapshot=NOVEMBER.isoformat()
    )
    assert report.publication.snapshot == NOVEMBER
    report = refresh(zone, warehouse, sources, batch=MARCH, skip_load=True)
    assert report.publication.snapshot == DECEMBER


def test_full_refresh_is_idempotent(spark, awkward_dir, folder, warehouse):
    def run_refresh():
        mart_df = full_refresh(spark, awkward_dir, folder.uri)
        return mart_df.toArrow(), warehouse.history("ratios_inpi").read().toArrow()

    for first, second in zip(run_refresh(), run_refresh()):
        assert_same_table(second, first)


def test_views_are_stable_across_sessions_until_republished(spark, warehouse, caplog):
    history = warehouse.history("ratios_inpi")
    history.load_stamped(statements(spark, statement(revenue=1)))
    warehouse.history("stock_entreprises").load_stamped(register(spark, company()))
    publish(warehouse)
    history.load_stamped(
        statements(spark, statement(revenue=2), statement(at=MARCH, revenue=3))
    )

    other_session = spark.newSession()
    attach_published_views(Warehouse(Location(other_session, warehouse.root.uri)))
    for session in (spark, other_session):
        assert values(session.table(MART_VIEW), "chiffre_d_affaires") == [1]

    with pytest.raises(UnknownSnapshot):
        publish(warehouse, "2020-01-01", strict=True)
    assert publish(warehouse, "2020-01-01").snapshot == MARCH
    assert "is not loaded" in caplog.text and "register lacks" in caplog.text
    assert spark.table(MART_VIEW).isEmpty()

    publish(warehouse, all_history=True)
    assert values(spark.table(MART_VIEW), "chiffre_d_affaires") == [3]
