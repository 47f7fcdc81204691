"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from bilanlake.sources.scratch import materialize
from tests.llm.corpora import DOCUMENTS, prose

QUESTION = prose("question", 20)
TEXTS = {
    1: prose(1, 200),
    2: None,
    3: "",
    4: "again and " * 100,
    5: f"{prose(1, 195)} with another ending",
    6: f"{prose(6)} {QUESTION}",
    7: f"{prose(7, 30_000)} {QUESTION}",
    8: f"{prose(8)} nobody@mail.example.com",
    None: prose(9),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, doc_id and f"s{doc_id % 2}", len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    colliding_columns = {
        name: lit("mine") for name in ("row", "kept", "spans", "items", "size")
    }
    tables = {
        "documents": spark.createDataFrame([*rows, rows[0]], DOCUMENTS).withColumns(
            colliding_columns
        ),
        "benchmark": spark.createDataFrame(
            [(0, QUESTION)], "item_id long, text string"
        ),
        "labels": spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, quality int"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_filters_or_masks_expected_documents(spark, data_dir):
    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [1, 1, 5, 6, 7, 8, None],
        [1, 6, 7, 8, None],
        [1, 7, 8, None],
        [1, 7, 8, None],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == original_df.dtypes
        assert Counter(row.doc_id for row in docs_df.collect()) == Counter(
            expected_ids
        ), name

    (masked_row,) = docs_df.exceptAll(original_df).collect()
    assert (masked_row.text, masked_row.n_chars) == (
        f"{prose(8)} [EMAIL]",
        len(masked_row.text),
    )


def test_mix_word_count_matches_cleaned_corpus(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert {piece.doc_id for piece in pieces} <= {1, 7, 8, None}
    assert sum(len(piece.text.split()) for piece in pieces) == 200 + 30_020 + 81 + 80
    assert not any("@" in piece.text for piece in pieces)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENTS), data_dir).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:4])
def test_downstream_filters_pass_through_null_and_empty_text(
    spark, data_dir, name, stage
):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, "text", "en", "a", None),
    ]
    assert (
        sorted(stage(spark, spark.createDataFrame(rows, DOCUMENTS), data_dir).collect())
        == rows
    )
