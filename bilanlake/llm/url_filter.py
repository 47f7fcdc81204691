"""Allow or block URLs by host and path rules, using a sort-merge range join.

With host labels reversed, a rule's key is a prefix of the key of every URL it matches, so it
defines an interval in sort order. Rules and URL keys are range-partitioned on the same boundaries
and sorted together. A single sweep with a stack of open, nested intervals then finds the longest
prefix match for each key. Neither side is broadcast, so there may be as many rules as URLs.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    least,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from bilanlake.llm.expressions import ascii_lower, null_to_empty
from bilanlake.llm.partitioning import (
    unique_column_name,
    skew_join_aggregate,
    choose_partition_count,
)
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.scratch import materialize

register_pickle_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

RANGE_ROWS = 2_000_000
MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 20
_BOUNDARY_CHARS = 120

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII
    letters lowercased."""
    return ascii_lower(regexp_extract(url, _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add host, path, rule and verdict to rows with a ``url``, given rules (host, path, verdict).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule wins; ties prefer block over allow, then the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has no ``://``
    has an empty host and path. A null rule path matches every path, and a rule without a host or
    verdict is ignored. Duplicate pages are preserved, rules are deduplicated, and input columns
    with the same name as an output column are overwritten.
    """
    address_col = unique_column_name(pages, "address")
    best_rule_col = unique_column_name(pages, "winner")
    url = null_to_empty("url")
    parsed_df = pages.withColumn(
        address_col, struct(url_host(url).alias("host"), url_path(url).alias("path"))
    )
    best_rules_df = _match_longest_rules(
        parsed_df.select(col(address_col).alias("address")).distinct(), rules
    )
    output_columns = {
        "host": col(address_col).host,
        "path": col(address_col).path,
        "rule": col(best_rule_col).text,
        "verdict": coalesce(col(best_rule_col).verdict, lit(default)),
    }
    joined_df = skew_join_aggregate(
        parsed_df, best_rules_df.toDF(address_col, best_rule_col), address_col, "left"
    )
    return joined_df.withColumns(output_columns).drop(address_col, best_rule_col)


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    intervals = materialize(_rule_intervals(rules), "url-rules")
    max_depth = intervals.agg(F.max("rule.depth")).first()[0] or 1
    probes = materialize(_probe_keys(addresses, max_depth), "url-keys")
    events = intervals.unionByName(probes, allowMissingColumns=True)

    is_probe = isnull("rule")
    boundaries = _range_boundaries(events)
    range_ids = _assign_ranges(col("key"), is_probe, boundaries)
    sorted_events = (
        events.withColumn("range", explode(range_ids))
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("range", "key", is_probe)
    )
    matches = sorted_events.mapInArrow(
        _sweep_intervals, events.select("address", "rule").schema
    )
    return matches.groupBy("address").agg(F.max("rule"))


def _sort_key(labels: Column, path: Column) -> Column:
    """Build a sort key such as ``net.example?/en/``. Hosts never contain ``?``, so one key can be
    a prefix of another only if their hosts are equal."""
    return concat(array_join(labels, "."), lit("?"), path)


def _reversed_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each valid rule's sort key and a struct of its fields in precedence order."""
    host = ascii_lower(col("host"))
    path = null_to_empty("path")
    verdict = col("verdict")
    text = concat(host, path)
    labels = _reversed_labels(host)
    rule = struct(
        length(text).alias("length"),
        (verdict == BLOCK).alias("blocks"),
        size(labels).alias("depth"),
        text.alias("text"),
        verdict.alias("verdict"),
    )
    is_valid = (host != "") & verdict.isNotNull() & ~text.rlike("[?#]")
    keyed_rules = rules.filter(is_valid).select(
        _sort_key(labels, path).alias("key"), rule.alias("rule")
    )
    return keyed_rules.distinct()


def _probe_keys(addresses: DataFrame, max_depth: int) -> DataFrame:
    """Build a probe key for the host and each parent domain, up to ``max_depth`` labels. Keys are
    salted with a host hash suffix to avoid skew when many sites share a path."""
    host = col("address.host")
    labels = _reversed_labels(col("address.host"))
    depths = sequence(lit(1), least(size(labels), lit(max_depth)))
    key = _sort_key(F.slice(labels, 1, col("depth")), col("address.path"))
    return addresses.withColumn("depth", explode(depths)).select(
        concat_ws("#", key, F.hex(F.hash(host))).alias("key"), "address"
    )


def _range_boundaries(events: DataFrame) -> list[str]:
    """Sample boundary keys for evenly sized ranges. They affect only partitioning, not results."""
    num_ranges = min(
        choose_partition_count(events.sparkSession, events.count(), RANGE_ROWS),
        MAX_RANGES,
    )
    sample_df = (
        events.select(xxhash64("key").alias("draw"), left("key", lit(_BOUNDARY_CHARS)))
        .orderBy("draw")
        .limit(num_ranges * _SAMPLES_PER_RANGE)
    )
    return sorted(key for _, key in sample_df.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _assign_ranges(key: Column, is_probe: Column, boundaries: list[str]) -> Column:
    """Return the range IDs for a key. A probe belongs to one range; a rule is also replicated to
    every later range whose lower boundary starts with the rule's key."""

    def find_range_ids(event_key: str, is_probe_key: bool) -> list[int]:
        first = bisect_right(boundaries, event_key)
        last = (
            first
            if is_probe_key
            else bisect_right(
                boundaries, event_key, key=lambda bound: bound[: len(event_key)]
            )
        )
        return list(range(first, last + 1))

    @arrow_udf("array<int>")
    def range_ids_udf(keys: pa.Array, probe_flags: pa.Array) -> pa.Array:
        return pa.array(
            map(find_range_ids, keys.to_pylist(), probe_flags.to_pylist()),
            pa.list_(pa.int32()),
        )

    return range_ids_udf(key, is_probe)


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the longest matching rule for each probe in one pass over the sorted events. Each key
    on the stack is a prefix of the one above it, so stack depth is bounded by key length.
    """
    stack: list[dict] = []
    for batch in batches:
        matches = []
        for event in batch.to_pylist():
            while stack and not _in_interval(event, stack[-1]):
                stack.pop()
            if event["rule"] is None:
                if stack:
                    matches.append(
                        {"address": event["address"], "rule": stack[-1]["rule"]}
                    )
            elif stack and stack[-1]["key"] == event["key"]:
                stack[-1] = max(
                    stack[-1],
                    event,
                    key=lambda interval: tuple(interval["rule"].values()),
                )
            else:
                stack.append(event)
        yield pa.RecordBatch.from_pylist(
            matches, batch.select(["address", "rule"]).schema
        )


def _in_interval(event: dict, interval: dict) -> bool:
    return event["range"] == interval["range"] and event["key"].startswith(
        interval["key"]
    )
