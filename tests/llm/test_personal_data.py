"""Tests for PII detection: offsets, validators, context and masking. All data is synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from bilanlake.llm.personal_data import find_personal_data, masked
from bilanlake.llm.queries import personal_data_spans
from tests.llm.corpora import (
    collect_by_id,
    physical_plan,
    runs_python,
    read_table_rows,
    make_documents,
)

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    )
    return (
        12 <= len(digits(value)) <= 19
        and sum(sum(divmod(d, 10)) for d in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, samples):
    result_df = find_personal_data(make_documents(spark, enumerate(samples)))
    rows = collect_by_id(
        result_df.withColumn("masked", masked(col("text"), col("spans")))
    )
    return [rows[doc_id] for doc_id in range(len(samples))]


def test_base_pii_types_match_reference_regexes(spark):
    rng = random.Random(7)
    parts = [
        *"@@...--++  ()09aZ_😀\n",
        "255",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        CARD,
        "+33 1 23 45",
    ]
    samples = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500)]
    samples += [
        None,
        "",
        "a@b.c+d@e.f",
        "0000.00255.0.1",
        " x ".join(["😀 a@b.c 1.2.3.4"] * 700),
    ]
    for text, row in zip(samples, scan(spark, samples)):
        assert [
            span[:3] for span in row.spans if span.kind in REFERENCE_RULES
        ] == find_reference_spans(text), text


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    samples = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 200_000,
        "a@" + "b." * 100_000 + "c",
    ]
    assert [len(row.spans) for row in scan(spark, samples)] == [0, 0, 0, 1]


def test_checksum_validation_and_context_scoring(spark):
    expected = {
        f"pay to {IBAN} now": [("iban", 0.8)],
        f"IBAN: {IBAN.replace(' ', '')}": [("iban", 1.0)],
        f"IBAN: {IBAN[:-1]}3": [],
        "NIR 2 55 08 14 168 025 38": [("card", 0.8), ("french_id", 0.95)],
        "NIR 2 55 08 14 168 025 39": [],
        "123-45-6789": [],
        "my SSN is 123-45-6789": [("us_id", 0.65)],
        "my SSN is 000-45-6789": [],
        "01 23 45 67 89": [],
        "01 23 45 67 89 (TÉL)": [("local_phone", 0.65)],
        f"tel {'x' * 50} 01 23 45 67 89": [],
        "hotel 555-010-0199": [],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    for text, row in zip(expected, scan(spark, expected)):
        assert [(span.kind, span.score) for span in row.spans] == expected[text], text


def test_masks_detected_spans(spark):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"😀 a@b.org\ufeff, {CARD}.": "😀 [EMAIL]\ufeff, [CARD].",
        "root@10.0.0.1 and 10.0.0.2": "[EMAIL] and [IP]",
        "+33 10.20.30.40@b.org!": "[PHONE]!",
    }
    assert [row.masked for row in scan(spark, expected)] == list(expected.values())


def test_handles_empty_input_duplicates_and_column_collisions(spark):
    assert find_personal_data(make_documents(spark, [])).isEmpty()
    docs_df = make_documents(spark, [(None, "a@b.c")] * 2).withColumns(
        {"spans": lit(1), "kind": lit(2)}
    )
    assert (
        find_personal_data(docs_df).select("spans.end", "kind").collect()
        == [([5], 2)] * 2
    )


def test_sample_corpus_spans_match_reference(spark, sample_dir):
    result_df = personal_data_spans(spark, sample_dir)
    assert not runs_python(result_df) and "Exchange" not in physical_plan(result_df)
    rows = collect_by_id(result_df)
    for doc in read_table_rows(sample_dir, "documents"):
        spans, row = find_reference_spans(doc["text"]), rows[doc["doc_id"]]
        expected = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            expected.count(k) for k in REFERENCE_RULES
        ]
