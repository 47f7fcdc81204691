"""Utilities for half-open intervals within a text."""

from collections.abc import Iterable, Sequence

from bilanlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

Interval = tuple[int, int]


def merge_intervals(intervals: Iterable[Interval]) -> list[Interval]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    merged: list[Interval] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def outside(data: bytes, runs: Sequence[Interval]) -> bytes:
    """Return ``data`` without the byte ranges in ``runs``, which must be sorted and disjoint."""
    bounds = [0, *(offset for interval in runs for offset in interval), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
