"""Shared column expressions for text and arrays. All run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
)

WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``.

    Catalyst would otherwise inline it into each lambda that uses it and recompute it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(col_name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def prefix_sums(numbers: Column) -> Column:
    """Return the n + 1 prefix sums of an n-element array, starting with 0.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def cumulative_sum(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda sums, value: array_append(sums, element_at(sums, -1) + value),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK))

    def accumulate_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda a, b: a + b)
        )
        return let(
            cumulative_sum(totals, zero),
            lambda offsets: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(
                        cumulative_sum(block, offsets[i]), 1, _SCAN_BLOCK
                    ),
                )
            ),
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)
