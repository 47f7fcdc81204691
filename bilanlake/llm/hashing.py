"""Hashing the words and word windows of many texts at once, inside a task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from bilanlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20

_LONG_WORD = 64


class HashedWords(NamedTuple):
    """The words of several texts, end to end. Text ``i`` has those from ``bounds[i]`` on."""

    hashes: np.ndarray
    bounds: np.ndarray


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Each text's bytes; null is empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def chunk_texts(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Whole texts in groups of about ``CHUNK_BYTES``, which keeps working arrays small."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text) + 1
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, with the constants of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def eight_byte_view(data: bytes) -> np.ndarray:
    """The eight bytes at every position as one number, without copying."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def hash_words(texts: Sequence[bytes]) -> HashedWords:
    """Hash the words of texts, as ``bytes.split`` finds them."""
    data = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    blank = (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    view = eight_byte_view(data)
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    unfinished = np.arange(len(starts))
    for done in range(0, _LONG_WORD, 8):
        left = lengths[unfinished] - done
        excess = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        piece = view[starts[unfinished] + done] << excess
        hashes[unfinished] = mix64(hashes[unfinished] ^ piece)
        unfinished = unfinished[left > 8]
    for word in unfinished:
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[starts[word] : starts[word] + lengths[word]]
        )

    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return HashedWords(hashes, np.searchsorted(starts, text_starts))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words that start at each position."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for step in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[step : step + count]
    return hashes
