"""Tests for sort-based URL rule matching, checked against a brute-force matcher."""

import random
import re

from pyspark.sql.functions import lit

from bilanlake.llm import url_filter
from bilanlake.llm.url_filter import apply_url_rules
from tests.llm.corpora import collect_by_id

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), PAGES)
    rows = collect_by_id(
        apply_url_rules(pages, spark.createDataFrame(rules, RULES)), "page_id"
    )
    return [tuple(rows[page_id])[2:] for page_id in range(len(urls))]


def brute_force_match_url(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (
            len(domain + prefix),
            verdict == "block",
            len(domain),
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_nested_rules_across_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "RANGE_ROWS", 40)
    rng = random.Random(3)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/! 😀\uffff", k=rng.randint(0, 3)))

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    urls = [
        "http://{}{}".format(*generate_host_path()) + rng.choice(["", "?x", "#/"])
        for _ in range(2000)
    ]
    assert run_url_filter(spark, urls, rules) == [
        brute_force_match_url(url, rules) for url in urls
    ]


def test_url_and_rule_edge_cases(spark):
    rules = [("NET", "/", "allow"), ("net", "/", "block"), ("org", None, "block")]
    rules += [
        (None, "/", "block"),
        ("com", "/", None),
        ("com", "/#", "block"),
        ("", "", "block"),
    ]
    long_host = "a." * 50_000 + "net"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/": ("", "", None, "allow"),
        "HTTP://É.A.Net/X?u=http://b.org/": ("É.a.net", "/X", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.org#x": ("a.org", "", "org", "block"),
        "http://anet/": ("anet", "/", None, "allow"),
        "http://a.com/#": ("a.com", "/", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
    }
    assert run_url_filter(spark, expected, rules) == list(expected.values())


def test_handles_empty_input_duplicates_and_column_name_collisions(spark):
    rules = spark.createDataFrame([("net", "/", "block")], RULES)
    pages = spark.createDataFrame([(None, "x://net/")] * 2, PAGES)
    pages = pages.withColumns({"address": lit(1), "rule": lit(2), "key": lit(3)})
    actual = apply_url_rules(pages, rules).select("address", "rule", "key").collect()
    assert actual == [(1, "net/", 3)] * 2
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    assert (
        apply_url_rules(pages, rules.limit(0), default="block").first().verdict
        == "block"
    )
