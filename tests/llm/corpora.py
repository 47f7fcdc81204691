"""Synthetic text generation and DataFrame helpers for the tests."""

import random

import pyarrow.parquet as pq

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, count=80):
    """Generate `count` random words. Different seeds are unlikely to share any word."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(4, 8)))
        for _ in range(count)
    )
    return " ".join(words)


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df):
    return any(
        keyword in physical_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
