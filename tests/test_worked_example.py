"""Test reports, audits and the catalogue against hand-calculated results on a synthetic dataset.

The mart has four rows. Company A's revenue grows from 100 in 2021 to 400 in 2023, when its risk
signal is critical. Company B's revenue falls from 800 in 2022 (critical) to 600 in 2023 (OK).
"""

from datetime import UTC, date, datetime
from itertools import product

import pytest

from bilanlake.jobs import find_jobs
from tests import awkward_data
from tests.rows import (
    CRITICAL,
    DECEMBER,
    NOVEMBER,
    assert_same_rows,
    company,
    statement,
)

STRUGGLING = {
    "resultat_net": -50,
    **CRITICAL,
    "marge_ebe": -1.0,
    "rotation_des_stocks_jours": 10.0,
    "credit_fournisseurs_jours": 90.0,
}
LOADED = "2025-12-03_14-30-15"
MISFILED = "2026-01-05_02-00-00"
IMPOSSIBLE = "2026-02-30_02-00-00"
FILES = {
    f"raw_data/2025-12/ratios_inpi__{LOADED}.parquet": 10,
    f"raw_data/2025-12/stock_entreprises__{LOADED}.csv": 20,
    f"raw_data/2025-12/ratios_inpi__{MISFILED}.parquet": 0,
    f"raw_data/2026-02/ratios_inpi__{IMPOSSIBLE}.csv": 5,
    "raw_data/2025-12/notes.txt": 1,
    "raw_data/2025-12/": 0,
}
TABLES = {
    "ratios_inpi_raw": [
        statement("A", 2020, None, 7),
        statement("A", 2021, NOVEMBER, 100),
        statement("A", 2022, NOVEMBER, 200),
        statement("A", 2023, NOVEMBER, 300),
        statement("A", 2021, DECEMBER, 100),
        statement("A", 2022, DECEMBER, 5, ebe=None),
        statement("A", 2023, DECEMBER, 400, **STRUGGLING),
        statement("B", 2022, DECEMBER, 800, **CRITICAL),
        statement("B", 2023, DECEMBER, 600, marge_ebe=11.0),
        statement("B", 2023, DECEMBER, 700, type_bilan="S", ratio_de_liquidite=0.5),
        statement("B", 2024, DECEMBER, -1),
        statement("B", 2026, DECEMBER, 1),
        *(
            statement(siren, revenue=revenue)
            for siren, revenue in zip("DEFG", (10, 20, 30, 40))
        ),
    ],
    "stock_entreprises_raw": [
        company("A", NOVEMBER, "41.20A", etatadministratifunitelegale="C"),
        company("F", NOVEMBER),
        company("A"),
        company("B"),
        company("C", activity="41.20A"),
        company("D", activity="00.00Z"),
        company("E", categorieentreprise=None),
    ],
    "landing_files": [
        {"path": path, "size_bytes": size, "updated_at": DECEMBER}
        for path, size in FILES.items()
    ],
}

PATHS = list(FILES)
JANUARY = datetime(2026, 1, 5, 2, tzinfo=UTC)
END_21, END_22, END_23 = (date(year, 12, 31) for year in (2021, 2022, 2023))
TRADE = "Commerce, transport & tourisme"
BUILDING = "Bâtiment & infrastructures"
STAFF = "10 à 49 salariés"
FORM = "Société commerciale"
SIZE = "Petites et Moyennes Entreprises"
EQUITY = "autonomie_financiere"
MARGIN = "marge_ebe"
DEBT = "taux_d_endettement"
DAYS = "poids_bfr_exploitation_sur_ca_jours"
LIQUIDITY = "ratio_de_liquidite"

EXPECTED = {
    "critical_companies": [
        ("A", END_23, None, TRADE, STAFF, "ACTIF", 80, 400, 100, 300.0, 1)
    ],
    "sector_year_kpis": [
        (TRADE, 2021, 1, 1, 100, 100, 100.0, 100.0, 100.0, 0.0, None),
        (TRADE, 2022, 1, 1, 800, 100, 12.5, 12.5, 12.5, 0.0, None),
        (TRADE, 2023, 2, 2, 1000, 50, 20.0, 20.0, 5.0, 0.5, 100 / 9),
    ],
    "risk_cube": [
        (year, *labels, *metrics)
        for labels in product([TRADE, None], [SIZE, None], ["NON", None])
        for year, *metrics in [
            (2021, 1, 1, 0.0, 0, 0, 100),
            (2022, 1, 1, 80.0, 1, 800, 800),
            (2023, 2, 2, 40.0, 1, 400, 1000),
            (None, 4, 2, 40.0, 2, 1200, 1900),
        ]
    ],
    "band_distribution where closing_year = 2023": [
        (2023, indicator, band, 2 // len(bands), 1 / len(bands))
        for indicator, *bands in [
            ("classe_marge_ebe", "<0%", "10–15%"),
            ("zone_solvabilite", "RISQUE ÉLEVÉ", "SAIN"),
            ("zone_liquidite", "RISQUE", "CONFORTABLE"),
            ("classe_caf_sur_ca", "2–4%"),
            ("zone_capacite_remboursement", "RISQUE", "CONFORTABLE"),
            ("zone_bfr_jours", "MODÉRÉ"),
            ("classe_bfr_jours", "0–20 j"),
            ("zone_rotation_stocks", "RAPIDE"),
            ("zone_credit_clients", "COURT"),
            ("zone_credit_fournisseurs", "LONG", "COURT"),
            ("classe_risque_globale", "ÉLEVÉ", "FAIBLE"),
            ("signal_risque", "Critique", "OK"),
        ]
        for band in bands
    ],
    "alert_rates": [
        (FORM, STAFF, "alerte_endettement_flag", 2, 1, 0.5, 400, 0),
        (FORM, STAFF, "alerte_autonomie_flag", 2, 1, 0.5, 400, 0),
        (FORM, STAFF, "alerte_solvabilite", 2, 1, 0.5, 400, 0),
        (FORM, STAFF, "alerte_liquidite_flag", 2, 1, 0.5, 400, 0),
        (FORM, STAFF, "alerte_bfr", 2, 0, 0.0, 0, 0),
        (FORM, STAFF, "alerte_resultat_net_negatif", 2, 1, 0.5, 400, 0),
        (FORM, STAFF, "alerte_remboursement_flag", 2, 1, 0.5, 400, 0),
    ],
    "cash_cycle_by_sector": [
        (TRADE, 2021, 1, 2.0, 2.0, 2.0, 2.0, 0.0),
        (TRADE, 2022, 1, 2.0, 2.0, 2.0, 2.0, 0.0),
        (TRADE, 2023, 2, 5.2, 2.0, 37.2, -30.0, 0.5),
    ],
    "top_companies_by_sector": [
        (TRADE, 2021, 1, "A", 100, 1.0, None, "OK"),
        (TRADE, 2022, 1, "B", 800, 1.0, None, "Critique"),
        (TRADE, 2023, 1, "B", 600, 0.6, -25.0, "OK"),
        (TRADE, 2023, 2, "A", 400, 0.4, 300.0, "Critique"),
    ],
    "sector_benchmarks where closing_year = 2023": [
        (TRADE, 2023, "taux_croissance_ca", 2, 56.25, 137.5, 218.75),
        (TRADE, 2023, MARGIN, 2, 2.0, 5.0, 8.0),
        (TRADE, 2023, DEBT, 2, 51.5, 101.0, 150.5),
        (TRADE, 2023, EQUITY, 2, 20.0, 30.0, 40.0),
        (TRADE, 2023, LIQUIDITY, 2, 0.875, 1.25, 1.625),
        (TRADE, 2023, DAYS, 2, 2.0, 2.0, 2.0),
    ],
    "peer_ranks": [
        ("A", END_21, 1, 0.5, 0.5, 0.5),
        ("A", END_23, 2, 0.25, 0.25, 0.75),
        ("B", END_22, 1, 0.5, 0.5, 0.5),
        ("B", END_23, 2, 0.75, 0.75, 0.25),
    ],
    "ratio_correlations": [
        (TRADE, EQUITY, MARGIN, 4, 0.5**0.5),
        (TRADE, EQUITY, DAYS, 4, None),
        (TRADE, EQUITY, LIQUIDITY, 4, 1.0),
        (TRADE, EQUITY, DEBT, 4, -1.0),
        (TRADE, MARGIN, DAYS, 4, None),
        (TRADE, MARGIN, LIQUIDITY, 4, 0.5**0.5),
        (TRADE, MARGIN, DEBT, 4, -(0.5**0.5)),
        (TRADE, DAYS, LIQUIDITY, 4, None),
        (TRADE, DAYS, DEBT, 4, None),
        (TRADE, LIQUIDITY, DEBT, 4, -1.0),
    ],
    "company_profiles": [
        ("A", TRADE, 2, END_21, END_23, [2022], [0, 80], 400, 100.0),
        ("B", TRADE, 2, END_22, END_23, [], [80, 0], 600, -25.0),
    ],
    "risk_migration": [
        (2021, "FAIBLE", "ABSENT", 1, 1.0),
        (2022, "ÉLEVÉ", "FAIBLE", 1, 1.0),
    ],
    "cohort_survival": [
        (2021, "FAIBLE", 0, 1, 1, 1, 1.0),
        (2021, "FAIBLE", 1, 1, 0, 1, 1.0),
        (2021, "FAIBLE", 2, 1, 1, 1, 1.0),
        (2022, "ÉLEVÉ", 0, 1, 1, 1, 1.0),
        (2022, "ÉLEVÉ", 1, 1, 1, 1, 1.0),
    ],
    "dashboard_charts where chart IN ('headline', 'working_capital_days', 'stock_turnover')": [
        (*point, 4, 2, 1900, 250, 400 / 19, 250 / 19, -18.0, 40.0, 0.5, 137.5, -75.0)
        + (0.5, 0.5, 0.5, 0.5, 0.0, 0.25, 0.5)
        for point in [
            ("headline", None, None),
            ("working_capital_days", "0–20 j", None),
            ("stock_turnover", TRADE, "RAPIDE"),
        ]
    ],
    "completeness_profile where null_count > 0 OR column_name = 'ebe'": [
        ("ratios_inpi_raw", None, "ebe", 1, 0, 0),
        ("ratios_inpi_raw", NOVEMBER, "ebe", 3, 0, 0),
        ("ratios_inpi_raw", DECEMBER, "ebe", 12, 1, 1),
        ("stock_entreprises_raw", DECEMBER, "categorieentreprise", 5, 1, 1),
    ],
    "quarantine_statements": [
        ("A", END_22, 5, "C", "incomplete", ["ebe"]),
        ("B", END_23, 700, "S", "duplicate", []),
    ],
    "mart_funnel": [
        (1, "raw", 16, 0),
        (2, "snapshot", 12, 4),
        (3, "complete", 11, 1),
        (4, "deduplicated", 10, 1),
        (5, "registered", 6, 4),
        (6, "in_period", 5, 1),
        (7, "mart", 4, 1),
    ],
    "conflicting_statements": [
        (DECEMBER, "B", END_23, 2, 2, ["C", "S"], 600, 700, 0, 20)
    ],
    "orphan_filers": [
        ("D", "unassigned_activity", 1, END_23, 10),
        ("E", "incomplete", 1, END_23, 20),
        ("F", "other_snapshot", 1, END_23, 30),
        ("G", "unknown", 1, END_23, 40),
    ],
    "filing_coverage": [(BUILDING, STAFF, 1, 0, 0, 0.0), (TRADE, STAFF, 2, 2, 2, 1.0)],
    "ratios_snapshot_diff where siren IN ('A', 'G')": [
        ("A", END_22, "removed", [], 200, None, "OK", None),
        (
            "A",
            END_23,
            "changed",
            ["chiffre_d_affaires", *STRUGGLING],
            300,
            400,
            "OK",
            "Critique",
        ),
        ("G", END_23, "added", [], None, 40, None, "OK"),
    ],
    "statement_revisions where siren = 'A'": [
        ("A", END_21, NOVEMBER, DECEMBER, 2, 1403, 0, 100, 100),
        ("A", END_22, NOVEMBER, NOVEMBER, 1, 1038, 0, 200, 200),
        ("A", END_23, NOVEMBER, DECEMBER, 2, 673, 1, 300, 400),
    ],
    "statements_with_register_as_of where chiffre_d_affaires IN (30, 40, 300, 400)": [
        (NOVEMBER, "A", END_23, 300, NOVEMBER, BUILDING, STAFF, "CESSÉ"),
        (DECEMBER, "A", END_23, 400, DECEMBER, TRADE, STAFF, "ACTIF"),
        (DECEMBER, "F", END_23, 30, NOVEMBER, TRADE, STAFF, "ACTIF"),
        (DECEMBER, "G", END_23, 40, None, None, None, None),
    ],
    "mart_by_snapshot": [
        (NOVEMBER, 3, 1, 0, 2, 600, 0.0),
        (DECEMBER, 4, 2, 2, 1, 1900, 40.0),
    ],
    "reconcile_loads": [
        ("2025-11-03_09-15-00", "ratios_inpi", 0, 3, "file_missing", 2, True),
        ("2025-11-03_09-15-00", "stock_entreprises", 0, 2, "file_missing", 2, True),
        (LOADED, "ratios_inpi", 1, 12, "loaded", 2, True),
        (LOADED, "stock_entreprises", 1, 5, "loaded", 2, True),
        (MISFILED, "ratios_inpi", 1, 0, "not_loaded", 0, False),
    ],
    "overview_metrics": [(3, 1, 4, 16, 7, 4, 2, DECEMBER)],
    "snapshot_history": [
        (1, "2025-12-03 14:30:15", "2025-12-03", "14:30:15", "Plus récent", 2),
        (2, "2025-11-03 09:15:00", "2025-11-03", "09:15:00", "Disponible", 2),
    ],
    "file_catalog": [
        (
            PATHS[0],
            "ratios_inpi",
            "2025",
            "12",
            "2025-12-03",
            "14-30-15",
            LOADED,
            DECEMBER,
        ),
        (
            PATHS[1],
            "stock_entreprises",
            "2025",
            "12",
            "2025-12-03",
            "14-30-15",
            LOADED,
            DECEMBER,
        ),
        (
            PATHS[2],
            "ratios_inpi",
            "2025",
            "12",
            "2026-01-05",
            "02-00-00",
            MISFILED,
            JANUARY,
        ),
    ],
    "rejected_files": [(PATHS[3], "bad_instant", 5), (PATHS[4], "bad_name", 1)],
    "files_per_batch": [
        (MISFILED, 1, 1, 1, 0, [PATHS[2]]),
        (LOADED, 2, 2, 2, 30, PATHS[:2]),
    ],
    "latest_batch_per_period": [
        ("all", MISFILED, 2),
        ("2025-12", LOADED, 1),
        ("2025-12-03", LOADED, 1),
    ],
    "list_batches": [
        (IMPOSSIBLE, "2026-02-30", "02:00:00", 1, True, 3),
        (MISFILED, "2026-01-05", "02:00:00", 2, True, 3),
        (LOADED, "2025-12-03", "14:30:15", 3, True, 3),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return awkward_data.write_folder(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_job_returns_expected_rows(spark, data_dir, case):
    job_name, _, condition = case.partition(" where ")
    result_df = find_jobs()[job_name](spark, data_dir).filter(condition or "true")
    assert_same_rows(result_df, EXPECTED[case])
