"""Read and write web archives as seekable Zstandard bundles of WARC 1.1 records.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
ID to its bundle, frame and offset within the frame. Every task attempt writes uniquely named
bundles, and Spark commits the index rows of only one attempt. Readers use the index, so they never
see orphaned files from a lost executor. Executors access the directory through PyArrow filesystems.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bilanlake.llm.expressions import null_to_empty
from bilanlake.llm.partitioning import skew_join_aggregate, choose_partition_count
from bilanlake.llm.seekable import FrameReader, FrameWriter
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.location import Location

register_pickle_by_value(__name__)

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_ROWS = 512

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Target sizes of an uncompressed frame and a compressed bundle. Lookups read whole frames."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 256 << 20


def write_archive(
    pages: DataFrame,
    archive: Location,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a new archive with one WARC record per row of ``pages`` (page_id, url, html).

    The payload is the UTF-8 encoded html, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest page_id becomes the response
    record, and the others become revisit records that reference it and store no payload. A null
    ID ranks lowest, and rows tied for the largest are all responses. Record IDs are derived from
    page_id and payload, so duplicate rows share an ID. A null URL is omitted, and spaces and
    control characters in a URL are percent-encoded. Other columns are ignored.
    """
    if (archive / "index").exists():
        raise FileExistsError(f"{archive.uri} already holds an archive")

    payload = null_to_empty("html").cast("binary")
    content_hash = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    # Give small payloads a synthetic join key that never matches, to avoid null-key skew.
    fallback_key = xxhash64("page_id", "url").cast("string").cast("binary")
    page_id = col("page_id").cast("long")
    originals_df = (
        pages.groupBy(content_hash.alias("content"))
        .agg(F.max(page_id).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    keyed_df = pages.select(
        coalesce(content_hash, fallback_key).alias("content"),
        page_id,
        "url",
        payload.alias("payload"),
    )

    (archive / "bundles").make_folder()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_bundles, _bundles_uri(archive), date, layout)
    records_df = skew_join_aggregate(keyed_df, originals_df, "content", "left").drop(
        "content"
    )
    index_df = records_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    index_df.write.parquet((archive / "index").uri, compression="zstd")


def read_index(archive: Location) -> DataFrame:
    """Read the archive index: record_id, page_id, bundle, frame and offset within the frame."""
    reader = archive.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
    return reader.parquet((archive / "index").pattern)


def read_archive(archive: Location, payloads: bool = True) -> DataFrame:
    """Read all records from the bundles, verifying each response against its payload digest.

    A revisit has the size and digest of the full payload, the record and page it refers to, and a
    null payload. If ``payloads`` is false, all payloads are null.
    """
    bundles_df = read_index(archive).select("bundle").distinct()
    repartitioned_df = bundles_df.repartition(
        choose_partition_count(archive.spark, bundles_df.count())
    )
    read_partition = partial(_read_bundles, _bundles_uri(archive), payloads)
    return repartitioned_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_records(archive: Location, record_ids_df: DataFrame) -> DataFrame:
    """Look up records by ``record_id``, reading only their frames. Unknown IDs are ignored."""
    index_df = (
        read_index(archive)
        .join(record_ids_df.select("record_id"), "record_id", "left_semi")
        .repartition("bundle", "frame")
        .sortWithinPartitions("bundle", "frame")
    )
    fetch_partition = partial(_fetch_from_bundles, _bundles_uri(archive))
    return index_df.mapInArrow(fetch_partition, from_arrow_schema(_RECORD_SCHEMA))


def _bundles_uri(archive: Location) -> str:
    return quote((archive / "bundles").qualified(), safe=":/@").replace(
        "s3a:", "s3:", 1
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _write_bundles(
    uri: str, date: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundles_dir = FileSystem.from_uri(uri)
    pages, index_entries = _iter_rows(batches), []
    for first_page in pages:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{bundles_dir}/{bundle}", compression=None) as sink:
            writer = FrameWriter(sink, layout.frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = _encode_record(date, **page)
                index_entries.append(
                    (record_id, page["page_id"], bundle, *writer.append(record))
                )
                if len(index_entries) >= _BATCH_ROWS:
                    yield _to_record_batch(index_entries, _INDEX_SCHEMA)
                    index_entries = []
                if sink.tell() >= layout.bundle_bytes:
                    break
            writer.finish()
    yield _to_record_batch(index_entries, _INDEX_SCHEMA)


def _read_bundles(
    uri: str, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundles_dir = FileSystem.from_uri(uri)
    for row in _iter_rows(batches):
        with fs.open_input_file(f"{bundles_dir}/{row['bundle']}") as source:
            reader = FrameReader(source)
            for frame_data in map(reader.frame, range(len(reader))):
                records, offset = [], 0
                while offset < len(frame_data):
                    record, offset = _decode_record(frame_data, offset)
                    records.append(record if payloads else record | {"payload": None})
                yield _to_record_batch(records, _RECORD_SCHEMA)


def _fetch_from_bundles(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundles_dir = FileSystem.from_uri(uri)
    for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{bundles_dir}/{bundle}") as source:
            reader = FrameReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame_data = reader.frame(frame_index)
                yield _to_record_batch(
                    [
                        _decode_record(frame_data, entry["offset"])[0]
                        for entry in frame_entries
                    ],
                    _RECORD_SCHEMA,
                )


def _to_record_batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _encode_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[str, bytes]:
    digest = hashlib.sha1(payload).hexdigest()
    is_revisit = original not in (None, page_id)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["Refers-To-Page-ID"] = original
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return fields["WARC-Record-ID"], b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def _decode_record(frame_data: bytes, offset: int) -> tuple[dict, int]:
    """Decode the record at ``offset`` in a frame and return it with the next record's offset."""
    warc_headers, block_start = _parse_headers(frame_data, offset)
    http_headers, payload_start = _parse_headers(frame_data, block_start)
    block_end = block_start + int(warc_headers["Content-Length"])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        frame_data[payload_start:block_end]
        if warc_headers["WARC-Type"] == "response"
        else None
    )
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )

    def get_int_header(name: str) -> int | None:
        return int(warc_headers[name]) if name in warc_headers else None

    record = {
        "record_id": warc_headers["WARC-Record-ID"],
        "record_type": warc_headers["WARC-Type"],
        "page_id": get_int_header("Page-ID"),
        "url": warc_headers.get("WARC-Target-URI"),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to_record": warc_headers.get("WARC-Refers-To"),
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "payload": payload,
    }
    return record, block_end + len(_BLANK_LINE)


def _parse_headers(frame_data: bytes, offset: int) -> tuple[dict[str, str], int]:
    """Return the header fields after the start line and the offset past the closing blank line."""
    end = frame_data.index(_BLANK_LINE, offset)
    lines = frame_data[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
