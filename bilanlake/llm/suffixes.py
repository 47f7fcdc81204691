"""Task-local suffix sampling, sorting and comparison.

Each sliding window of ``length`` bytes selects one suffix starting inside it, its minimizer, based
only on the window's content. Identical windows therefore select suffixes at the same relative
offset, and those suffixes share their first ``depth`` bytes, called the head. A sparse array of
the sampled suffixes thus finds every repeated window while storing only a fraction of all suffixes:
one in 169 for 400-byte windows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from bilanlake.llm.hashing import eight_byte_view, mix64
from bilanlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_WINDOWS = 1 << 16
_POSITION_BITS = np.uint64(32)


class SampledSuffixes(NamedTuple):
    """Sampled suffixes in columnar form. A suffix's context covers the windows that select it, from
    ``offset - before`` to ``offset + after``. Consecutive identical contexts in periodic text are
    stored once, and ``echo`` is the number of bytes the repeats extend beyond the first.
    """

    text: np.ndarray
    offset: np.ndarray
    before: np.ndarray
    after: np.ndarray
    echo: np.ndarray
    head: np.ndarray


def sort_depth_bytes(length: int) -> int:
    """Return the number of leading bytes used to sort suffixes for the given window length."""
    if length < 8:
        raise ValueError("Repeated strings must be at least 8 bytes long")
    return min(max(length // 4, 8), 64)


def sample_suffixes(texts: Sequence[bytes], length: int) -> Iterator[SampledSuffixes]:
    """Yield the minimizer suffixes of ``texts``, one block of windows at a time."""
    data = b"".join(texts)
    depth = sort_depth_bytes(length)
    bounds = np.cumsum([0, *map(len, texts)])
    for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        block = data[block_start : block_start + _BLOCK_WINDOWS + length - 1]
        suffix_pos, first, last = (
            block_start + offsets
            for offsets in _select_minimizers(block, length, depth)
        )

        text_idx = np.searchsorted(bounds, suffix_pos, "right") - 1
        start = np.maximum(first, bounds[text_idx])
        end = np.minimum(last + length, bounds[text_idx + 1])
        in_bounds = end - start >= length
        text_idx = text_idx[in_bounds]
        suffix_pos = suffix_pos[in_bounds]
        start = start[in_bounds]
        end = end[in_bounds]
        if not len(text_idx):
            continue

        is_run_start = np.ones(len(text_idx), bool)
        may_repeat = (
            (np.diff(text_idx) == 0)
            & (np.diff(suffix_pos - start) == 0)
            & (np.diff(end - start) == 0)
        )
        for i in np.flatnonzero(may_repeat).tolist():
            is_run_start[i + 1] = (
                data[start[i] : end[i]] != data[start[i + 1] : end[i + 1]]
            )
        yield SampledSuffixes(
            text_idx[is_run_start],
            (suffix_pos - bounds[text_idx])[is_run_start],
            (suffix_pos - start)[is_run_start],
            (end - suffix_pos)[is_run_start],
            end[np.roll(is_run_start, -1)] - end[is_run_start],
            np.ndarray((len(data) - depth + 1,), f"S{depth}", data, strides=(1,))[
                suffix_pos[is_run_start]
            ],
        )


def window_equivalence_classes(
    contexts: Sequence[bytes], before: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's context index, offset within that context, and equivalence class id.
    Two windows share an id if and only if they are identical.

    Windows are identical if they match far enough forward and backward from their sampled suffixes.
    Both checks use the longest common prefix (LCP) of adjacent sorted strings, without hashing.
    """
    num_contexts = len(contexts)
    split_points = before.tolist()
    window_counts = np.fromiter(map(len, contexts), int, num_contexts) - length + 1
    context_idx = np.repeat(np.arange(num_contexts), window_counts)
    start = np.arange(len(context_idx)) - np.repeat(
        np.cumsum(window_counts) - window_counts, window_counts
    )
    lookback = before[context_idx] - start
    lookback_range = np.arange(lookback.max() + 1)

    def assign_group_ids(strings: list[bytes], min_lcp: np.ndarray) -> np.ndarray:
        ranks, lcp = _rank_with_lcp(strings, length)
        group_ids = np.cumsum(lcp < min_lcp[:, None], axis=1, dtype=np.int32)
        return group_ids[lookback, ranks[context_idx]]

    forward_ids = assign_group_ids(
        [ctx[pos:] for ctx, pos in zip(contexts, split_points)], length - lookback_range
    )
    backward_ids = assign_group_ids(
        [ctx[:pos][::-1] for ctx, pos in zip(contexts, split_points)], lookback_range
    )
    return (
        context_idx,
        start,
        (forward_ids.astype(np.int64) * num_contexts + backward_ids) * length
        + lookback,
    )


def _select_minimizers(
    data: bytes, length: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimizer's position and the first and last windows that select it.

    A window selects the leftmost minimum-hash suffix whose head it fully contains. Heads whose
    first eight bytes appear to recur are ranked last to avoid oversampling periodic text.
    """
    hashes = mix64(eight_byte_view(data))
    num_heads = len(data) - depth + 1
    tags = hashes.astype(np.uint8)
    is_periodic = np.zeros(num_heads, bool)
    for period in range(1, depth - 7):
        is_periodic |= tags[:num_heads] == tags[period : period + num_heads]

    ranks = hashes[:num_heads] >> np.uint64(33) | is_periodic.astype(
        np.uint64
    ) << np.uint64(31)
    minima = ranks << _POSITION_BITS | np.arange(num_heads, dtype=np.uint64)
    width = 1
    while step := min(width, length - depth + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    last_windows = np.flatnonzero(np.append(minima[1:] != minima[:-1], True))
    return (
        minima[last_windows].astype(np.uint32).astype(int),
        np.append(0, last_windows[:-1] + 1),
        last_windows,
    )


def _rank_with_lcp(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort ranks of the strings padded to ``width``, and the LCP array in rank order."""
    padded = np.array(strings, f"S{width}")
    order = np.argsort(padded)
    sorted_bytes = padded[order].view(np.uint8).reshape(len(strings), width)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return np.argsort(order), np.append(width, lcp)
