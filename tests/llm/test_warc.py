"""Tests for WARC archives: round trips, revisit records, random access and the on-disk format."""

import hashlib
import io
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from bilanlake.llm.seekable import FrameReader, FrameWriter
from bilanlake.llm.warc import (
    ArchiveLayout,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from bilanlake.sources.location import Location
from tests.llm.corpora import prose

PAGES = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999

# The last row's URL and payload are synthetic values that mimic WARC syntax.
ROWS = [
    *((i, f"http://a.test/{i}", prose(i, 300)) for i in range(100, 160)),
    *[
        (1, "u", LARGE),
        (2, None, LARGE),
        (3, "u", LARGE),
        (3, "u", LARGE),
        (None, "u", LARGE),
    ],
    *[
        (4, "", SMALL),
        (5, "u", SMALL),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", prose(8, 300_000)),
    ],
    (9, "u\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = Location(spark, tmp_path_factory.mktemp("warc") / "crawl [1] é%20")
    pages = spark.createDataFrame(ROWS, PAGES).withColumn("content", lit(1))
    write_archive(
        pages, folder, layout=ArchiveLayout(frame_bytes=8000, bundle_bytes=20_000)
    )
    return folder


def test_round_trip(archive):
    def build_expected_record(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 3
        return (
            page_id,
            url and url.replace("\r\n", "%0D%0A").replace(" ", "%20"),
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 3, None) if is_revisit else ("response", None, payload)),
        )

    columns = [
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    records = read_archive(archive).select(*columns, "payload").collect()
    assert Counter(map(tuple, records)) == Counter(
        build_expected_record(*row) for row in ROWS
    )


def test_revisit_record_resolves_to_original_payload(archive):
    record_ids = read_archive(archive).selectExpr("refers_to_record AS record_id")
    fetched = fetch_records(archive, record_ids).select("page_id", "payload").collect()
    assert fetched == [(3, LARGE.encode())] * 2


def test_index_lookup_matches_full_scan(archive):
    index = read_index(archive)
    assert (
        min(
            index.agg(count_distinct("bundle"), F.max("frame"), F.max("offset")).first()
        )
        > 1
    )
    fetched = fetch_records(archive, index).collect()
    scanned = read_archive(archive).collect()
    assert Counter(fetched) == Counter(scanned)


def test_bundles_are_plain_zstandard_with_a_seek_table(archive):
    record_count = 0
    for bundle in Path(archive.uri, "bundles").iterdir():
        data = bundle.read_bytes()
        frame_count, _, magic = struct.unpack("<IBI", data[-9:])
        sizes = list(struct.iter_unpack("<II", data[-9 - 8 * frame_count : -9]))
        content = zstandard.open(io.BytesIO(data)).read()
        assert magic == 0x8F92EAB1 and content.startswith(b"WARC/1.1\r\n")
        assert list(map(sum, zip(*sizes))) == [
            len(data) - 17 - 8 * frame_count,
            len(content),
        ]
        record_count += content.count(b"\r\nWARC-Record-ID: ")
    assert record_count == len(ROWS)


def test_reads_frames_independently_and_detects_corruption():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, frame_bytes=4)
    assert [writer.append(part) for part in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    writer.finish()
    # Deliberately corrupt the first frame.
    corrupted = sink.getvalue().to_pybytes().replace(b"abcde", b"abXde")
    reader = FrameReader(pa.BufferReader(corrupted))
    assert reader.frame(1) == b"f"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError):
        FrameReader(pa.BufferReader(corrupted[:-1]))


def test_empty_archive_ignores_orphan_files_and_is_not_overwritten(spark, folder):
    pages = spark.createDataFrame([], PAGES)
    write_archive(pages, folder)
    (folder / "bundles/lost-task.warc.zst").create_text("half a bundle")
    assert read_archive(folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(pages, folder)
