"""A quality classifier using two Zstandard dictionaries, one trained on good text and one on bad.

A text compresses better with the dictionary of the class that it resembles. The difference in
compressed size, normalised for length, is converted to a probability by Platt scaling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, octet_length, xxhash64

from bilanlake.llm.expressions import null_to_empty
from bilanlake.llm.hashing import iter_utf8_bytes
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.scratch import materialize

register_pickle_by_value(__name__)

LEVEL = 3

# In a long text, the compressor soon matches against earlier content instead of the dictionary.
# Compressing in chunks makes the whole text contribute to the score, not just its start.
PIECE_BYTES = 512

# Smoothing term added to each length, so a one-byte difference cannot decide a short text's score.
_DAMPING_BYTES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for training. Scoring always uses the full text of every document.

    Up to ``rows_per_class`` labelled documents per class are sampled by a hash of their id. Half
    are held out for calibration. The rest train the dictionaries on up to ``bytes_per_class`` of
    whole texts, excluding any longer than ``dictionary_bytes``.
    """

    rows_per_class: int = 4000
    bytes_per_class: int = 4 << 20
    dictionary_bytes: int = 64 << 10


@dataclass(frozen=True)
class CompressionClassifier:
    """The (bad, good) dictionaries and the linear coefficients that map a margin to log odds."""

    dictionaries: tuple[bytes, bytes]
    slope: float = 0.0
    intercept: float = 0.0

    def margin(self, text: Column) -> Column:
        """Return the bytes saved by the good dictionary over the bad one, per byte of text."""
        dictionaries = self.dictionaries

        @arrow_udf("double")
        def margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_bad, compress_good = (
                _compressor(dictionary).compress for dictionary in dictionaries
            )

            def compute_margin(data: bytes) -> float:
                bytes_saved = sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in _pieces(data)
                )
                return bytes_saved / (len(data) + _DAMPING_BYTES)

            for texts in batches:
                yield pa.array(
                    map(compute_margin, iter_utf8_bytes(texts)), pa.float64()
                )

        return margins(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is good, based only on its text.

        Null and empty texts have a margin of 0. Identical texts get identical scores, and an
        existing ``score`` column is replaced.
        """
        log_odds = self.slope * self.margin(null_to_empty("text")) + self.intercept
        return docs.withColumn("score", 1 / (1 + exp(-log_odds)))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> CompressionClassifier:
    """Train a classifier on documents (doc_id, text) and labels (doc_id, quality: 1 good, 0 bad).

    Label rows with a null or no matching document are ignored, duplicates count once, and a
    document with conflicting labels counts as good. If a class has no text, every score falls back
    to the prior: the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    labelled = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi"),
        "labelled",
    )
    class_sizes = dict(labelled.groupBy("label").count().collect())
    sampled = _sample_per_class(
        labelled.withColumn("draw", xxhash64("doc_id")), config.rows_per_class
    )
    examples = materialize(
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled), "doc_id")
        .select("label", "text", xxhash64("text").alias("draw")),
        "examples",
    )

    # Split by text hash so that duplicates of training texts cannot leak into the calibration set.
    is_holdout = col("draw") % 2 == 0
    classifier = CompressionClassifier(
        _train_dictionaries(examples.filter(~is_holdout), config)
    )
    margins_df = examples.filter(is_holdout).select(
        "label", "draw", classifier.margin(col("text"))
    )
    calibration_rows = _sample_per_class(
        margins_df.distinct(), config.rows_per_class
    ).collect()
    slope, intercept = fit_platt_scaling(
        np.array([margin for _, _, margin in sorted(calibration_rows)], float),
        np.array([label for label, _, _ in sorted(calibration_rows)], int),
        np.array([class_sizes.get(label, 0) for label in (0, 1)]),
    )
    return replace(classifier, slope=slope, intercept=intercept)


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to smoothed labels (Platt, 1999) and return (slope, intercept),
    with the intercept corrected from the sample's class balance to that of ``class_sizes``.
    """
    counts = np.bincount(labels, minlength=2)
    prior = float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))
    if not counts.all() or np.ptp(margins) == 0:
        return 0.0, prior

    targets = np.array([1 / (counts[0] + 2), (counts[1] + 1) / (counts[1] + 2)])[labels]
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, design @ coefs) - targets * (design @ coefs)).sum()

    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probabilities = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        while log_loss(coefs + step) >= log_loss(coefs) and np.abs(step).max() > 1e-9:
            step /= 2
        coefs += step
    return float(coefs[0]), float(
        coefs[1] + prior - np.log((counts[1] + 1) / (counts[0] + 1))
    )


def _sample_per_class(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows per class, taking those with the smallest ``draw`` hash."""
    bad, good = (
        df.filter(col("label") == label).orderBy("draw").limit(limit)
        for label in (0, 1)
    )
    return bad.unionByName(good)


def _train_dictionaries(
    examples: DataFrame, config: TrainingConfig
) -> tuple[bytes, bytes]:
    """Train the (bad, good) dictionaries with the same target size to avoid biasing the margin."""
    length = octet_length("text")
    eligible = examples.filter(length.between(1, config.dictionary_bytes))
    sizes_df = eligible.select("label", "draw", length.alias("size")).distinct()
    candidates = sorted(_sample_per_class(sizes_df, config.rows_per_class).collect())

    samples = []
    for label in (0, 1):
        rows = [row for row in candidates if row.label == label]
        totals = accumulate(row.size for row in rows)
        hashes = [
            row.draw
            for row, total in zip(rows, totals)
            if total <= config.bytes_per_class
        ]
        if not hashes:
            return b"", b""
        selected = eligible.filter(
            (col("label") == label) & (col("draw") <= hashes[-1])
        )
        texts = sorted(selected.select("draw", "text").distinct().collect())
        samples.append([chunk for _, text in texts for chunk in _pieces(text.encode())])

    size = min(config.dictionary_bytes, *(sum(map(len, chunks)) for chunks in samples))
    return _train_dictionary(samples[0], size), _train_dictionary(samples[1], size)


def _train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, or concatenate the samples if Zstandard rejects them (e.g. too few)."""
    try:
        return zstandard.train_dictionary(
            size, list(samples), k=256, d=8, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(LEVEL, dict_data=dict_data, write_dict_id=False)


def _pieces(data: bytes) -> Iterator[bytes]:
    return (
        data[start : start + PIECE_BYTES] for start in range(0, len(data), PIECE_BYTES)
    )
