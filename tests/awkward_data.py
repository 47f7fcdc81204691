"""Generate a small, fully synthetic test dataset with a high rate of edge cases and bad records."""

import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bilanlake.schemas import AMOUNTS, RATIOS, history_schema, source_schema
from tests.rows import DECEMBER, MARCH, NOVEMBER, company, statement

_LINES = pa.schema({"line_id": pa.int64(), "raw_line": pa.string()})
SCHEMAS = {
    "ratios_inpi_raw": to_arrow_schema(history_schema("ratios_inpi")),
    "stock_entreprises_raw": to_arrow_schema(history_schema("stock_entreprises")),
    "ratios_inpi": to_arrow_schema(source_schema("ratios_inpi")),
    "stock_entreprises": to_arrow_schema(source_schema("stock_entreprises")).append(
        pa.field("societemissionunitelegale", pa.string())
    ),
    "landing_files": pa.schema(
        {
            "path": pa.string(),
            "size_bytes": pa.int64(),
            "updated_at": pa.timestamp("us", "UTC"),
        }
    ),
    "data_sources": pa.schema(
        {
            **dict.fromkeys(["name", "description", "url"], "string"),
            "active": "bool",
            "format": "string",
        }
    ),
    "stock_csv_lines": _LINES,
    "ratios_json_lines": _LINES,
}

HOT_SIREN = "000000000"
SIRENS = [f"{number:09d}" for number in range(40)] + [
    "",
    "7",
    " 000000001",
    "é",
    "～",
    "😀",
    None,
]
CLOSING_DATES = [date(year, 12, 31) for year in (1999, *range(2018, 2026))] * 2 + [
    date(1900, 1, 1),
    date(2000, 1, 1),
    date(2022, 6, 30),
    date(2024, 2, 29),
    date(2026, 1, 1),
]
RATIO_THRESHOLDS = (
    -10,
    0,
    1,
    1.5,
    2,
    3,
    4,
    5,
    6,
    8,
    10,
    15,
    20,
    25,
    30,
    40,
    60,
    80,
    150,
)
RATIO_VALUES = [
    threshold + delta for threshold in RATIO_THRESHOLDS for delta in (-0.01, 0.0, 0.01)
] + [-0.0, 9000.0]
NON_FINITE_VALUES = (math.nan, math.inf, -math.inf)
EURO_AMOUNTS = (-500, -1, 0, 0, 1, 100, 100, 250, 1000, 2**33, 2**53, 2**53 + 1)
CODES = {
    "nomunitelegale": [None, "", "ÉTÉ", "ÉTÉ", ' A, "B" '],
    "sexeunitelegale": [None, "F", "M"],
    "categorieentreprise": ["PME", "PME", "ETI", "GE", "pme", ""],
    "etatadministratifunitelegale": ["A", "A", "A", "C", "A "],
    "categoriejuridiqueunitelegale": [0, -1, 1000, 5499, 5499, 9220],
    "activiteprincipaleunitelegale": ["47.11B"] * 5
    + ["62.01Z", "00.00Z", "04.10Z", "1.11Z", ""],
    "economiesocialesolidaireunitelegale": ["N", "N", "O", "o"],
    "trancheeffectifsunitelegale": ["00", "02", "02", "02", "53", "NN"],
}
PATHS = [
    "raw_data/",
    "raw_data/2025-11/",
    "raw_data/2025-11/ratios_inpi__2025-11-03_09-15-00.parquet",
    "raw_data/2025-11/ratios_inpi__2025-11-03_09-15-00.csv",
    "raw_data/2024-01/stock_entreprises__2025-11-03_09-15-00.csv",
    "raw_data/2025-11/ratios_inpi__2025-11-04_09-15-00.parquet/",
    "raw_data/2026-03/ratios_inpi__2026-03-08_02-30-00.parquet",
    "raw_data/2026-03/stock_entreprises__2026-03-08_02-30-00.parquet",
    "raw_data/2026-03/2026-04/stock_entreprises__2026-04-01_00-00-00.parquet",
    "raw_data/2026-13/Dépôts régionaux__copie__2024-02-29_23-59-59.csv",
    "raw_data/2026-03/stock_entreprises_et_ratios_inpi___2026-03-01_00-00-00.csv",
    "/0001-01/a__0001-01-02_00-00-00.csv",
    "raw_data/1582-10/a__1582-10-10_00-00-00.csv",
    "raw_data/0000-01/a__0000-01-01_00-00-00.csv",
    "raw_data/2025-02/a__2025-02-29_08-00-00.parquet",
    "raw_data/2025-02/a__2025-02-01_24-00-00.parquet",
    "raw_data/2025-02/a__2025-02-01_23-59-60.parquet",
    "raw_data/2025-02/a__2025-02-01_08-00-00.parquet\n",
    "raw_data/2025-02/a\nb__2025-02-01_08-00-00.parquet",
    "raw_data/2025-02/a__2025-02-01_08-00-00.PARQUET",
    "raw_data/2025-02/a__２025-02-01_08-00-00.csv",
    "raw_data/2025-02/a__20250201_08-00-00.csv",
    "raw_data/2025-02/__2025-02-01_08-00-00.csv",
    "2025-02/a__2025-02-01_08-00-00.csv",
    "a___",
    "a__",
    "notes.txt",
    "",
]


def generate_tables(seed=7):
    """Generate rows for each table, skewed so that one hot SIREN has a third of the statements."""
    rng = random.Random(seed)

    def inject_nulls(row, null_rate):
        lineage_cols = ("extraction_timestamp",)
        return {
            name: (
                None
                if name not in lineage_cols and rng.random() < null_rate
                else row[name]
            )
            for name in row
        }

    def generate_statement(timestamp):
        ratios = {
            name: rng.choice(NON_FINITE_VALUES if rng.random() < 0.03 else RATIO_VALUES)
            for name in RATIOS
        }
        if rng.random() < 0.3:
            ratios |= {
                "taux_d_endettement": 151.0,
                "autonomie_financiere": 1.0,
                "ratio_de_liquidite": 0.5,
            }
        return statement(
            HOT_SIREN if rng.random() < 1 / 3 else rng.choice(SIRENS),
            rng.choice(CLOSING_DATES),
            timestamp,
            type_bilan=rng.choice("CSK"),
            confidentiality=rng.choice(["Public", "", None]),
            **{name: rng.choice(EURO_AMOUNTS) for name in AMOUNTS},
            **ratios,
        )

    def generate_company(timestamp):
        return company(
            rng.choice(SIRENS),
            timestamp,
            **{name: rng.choice(CODES[name]) for name in CODES},
        )

    def generate_snapshots(row_factory, size, timestamps):
        """Generate snapshots that each keep most previous rows, update some and insert new ones."""
        snapshots = []
        current = [row_factory(None) for _ in range(size)]
        for timestamp in timestamps:
            current = [row for row in current if rng.random() < 0.9] + [
                row_factory(None) for _ in range(size // 10)
            ]
            for index in rng.sample(range(len(current)), size // 4):
                name, value = rng.choice(list(row_factory(None).items())[2:])
                current[index] = {**current[index], name: value}
            lineage = {
                "extraction_timestamp": timestamp,
                "extraction_date": timestamp and timestamp.date(),
            }
            snapshots.append(
                [
                    inject_nulls(row | lineage, 0.005)
                    for row in current + current[: size // 10]
                ]
            )
        return snapshots

    statements_only_ts = datetime(2025, 12, 3, 9, 15, tzinfo=UTC)
    register_only_ts = datetime(2026, 9, 14, 11, 42, 30, tzinfo=UTC)
    shared_timestamps = [None, NOVEMBER, DECEMBER, MARCH]
    *statement_history, next_statements = generate_snapshots(
        generate_statement, 450, [statements_only_ts, *shared_timestamps, None]
    )
    *company_history, next_companies = generate_snapshots(
        generate_company, 90, [*shared_timestamps, register_only_ts, None]
    )
    return {
        "ratios_inpi_raw": [row for snapshot in statement_history for row in snapshot],
        "stock_entreprises_raw": [
            row for snapshot in company_history for row in snapshot
        ],
        "ratios_inpi": next_statements,
        "stock_entreprises": [
            row | {"societemissionunitelegale": rng.choice(["O", "N", "", None])}
            for row in next_companies
        ],
        "landing_files": [
            {
                "path": path,
                "size_bytes": index % 6,
                "updated_at": MARCH - timedelta(hours=index),
            }
            for index, path in enumerate(PATHS)
        ],
        "data_sources": [
            {"name": "ratios_inpi", "url": "https://a.example/csv", "format": "JSON"},
            {
                "name": "stock_entreprises",
                "url": "https://a.example/all.CSV",
                "active": True,
            },
            {
                "name": "Dépôts",
                "url": "https://a.example/parquet?from=csv",
                "format": "xml",
            },
            {"name": "stopped", "url": "https://a.example/", "active": False},
        ],
    }


def write_table(path, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)


def write_folder(data_dir, rows_by_table):
    """Write every table to ``data_dir``, empty if no rows are given, and return the path."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)
