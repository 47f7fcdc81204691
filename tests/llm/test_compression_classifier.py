"""Tests for the compression classifier, evaluated on held-out documents."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from bilanlake.llm.compression_classifier import (
    TrainingConfig,
    fit_platt_scaling,
    train,
)
from bilanlake.llm.queries import quality_scores
from tests.llm.corpora import collect_by_id, prose, read_table_rows, make_documents

LABELS = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_and_calibration(spark, large_sample_dir):
    scored = collect_by_id(quality_scores(spark, large_sample_dir))
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scored.items())
    assert all(row.predicted == (row.score >= 0.7) for row in scored.values())
    labels = [
        row
        for row in read_table_rows(large_sample_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    y_true = np.array([row["quality"] for row in labels])
    scores = np.array([scored[row["doc_id"]].score for row in labels])
    assert (scores[y_true == 1] >= 0.7).mean() > 0.98
    assert (scores[y_true == 0] < 0.7).mean() > 0.95
    assert abs(scores.mean() - y_true.mean()) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in read_table_rows(sample_dir, "labels")
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels[::-1]), tmp_path / "labels.parquet"
    )
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == collect_by_id(
        quality_scores(spark, sample_dir)
    )


def test_trains_on_small_dataset_with_edge_cases(spark):
    # Simulate low-quality text by inserting symbols between words.
    rows = [
        (i, prose(i) if i % 2 else prose(i).replace(" ", "$$$ | ")) for i in range(60)
    ]
    rows += [rows[0], (None, "x"), (70, None), (71, ""), (72, prose(72, 100_000))]
    rows += [(73, prose(73, 2000) + prose(74, 20_000).replace(" ", "$$$ | "))]
    labels = [(i, i % 2) for i in (*range(40), 1, 70, 71, 72, 99)] + [
        (41, None),
        (None, 1),
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {"score": lit("mine"), "label": lit(7)}
    )
    classifier = train(
        docs_df,
        spark.createDataFrame(labels, LABELS),
        TrainingConfig(rows_per_class=20),
    )
    scored = collect_by_id(classifier.score(docs_df))
    assert all((scored[i].score > 0.5) == i % 2 for i in range(40, 60))
    assert all(0 <= row.score <= 1 and row.label == 7 for row in scored.values())
    assert (
        scored[70].score == scored[71].score
        and scored[72].score > 0.5 > scored[73].score
    )


@pytest.mark.parametrize("labels, prior", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs_df = make_documents(spark, [(1, prose(1)), (2, prose(2))])
    classifier = train(docs_df, spark.createDataFrame(labels, LABELS))
    assert [row.score for row in classifier.score(docs_df).collect()] == pytest.approx(
        [prior] * 2
    )
    assert classifier.score(docs_df.limit(0)).isEmpty()


def test_platt_scaling_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    labels = (rng.random(len(margins)) < 1 / (1 + np.exp(1 - 2 * margins))).astype(int)
    assert fit_platt_scaling(margins, labels, np.bincount(labels)) == pytest.approx(
        (2, -1), abs=0.06
    )
