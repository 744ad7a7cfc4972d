"""All URLs here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from millrace.llm.queries import URL_RULES
from millrace.llm.url_filter import Rule, UrlFilter
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, url string"


def collect_filter_report(spark, url_filter, urls):
    return (
        url_filter.report(table(spark, list(enumerate(urls)), PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2/porn": ("example.org", "/en/2/porn", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a/b://É.com/de/\nhttp://c": ("É.com", "/de/\nhttp://c", "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_filter_report(spark, UrlFilter(URL_RULES), expected)
    assert [tuple(row)[1:5] for row in rows] == list(expected.values())


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://example.net/XXX1": "block",
        "http://example.net/p%6Frn": "block",
        "http://cheap-pills.example.net/": "block",
        "http://example.net/" + "a/" * 100_000 + "viagra": "block",
        "http://specialist.example.net/essex/alphabet": "allow",
        "http://casino.example.net/casino/casino": "allow",
        "http://example.net/free-farm": "allow",
        "http://example.net/éporn": "allow",
    }
    assert [
        row.verdict for row in collect_filter_report(spark, UrlFilter(), expected)
    ] == list(expected.values())


def test_block_rule_wins_ties_and_term_lists_can_be_empty(spark):
    url_filter = UrlFilter(
        [Rule("allow", "Net"), Rule("block", "net")], strict_terms=(), soft_terms={}
    )
    rows = collect_filter_report(spark, url_filter, ["x://a.net/", "x://porn/"])
    assert [row.verdict for row in rows] == ["block", "allow"]
    with pytest.raises(ValueError, match="verdict"):
        UrlFilter([Rule("maybe", "net")])


def test_allowed_rows_preserve_all_columns(spark):
    rows = [(1, "x://a"), (1, "x://a"), (None, None), (2, "x://porn")]
    pages_df = table(spark, rows, PAGE_SCHEMA).withColumns(
        dict.fromkeys(["host", "verdict", "carried"], F.lit(7))
    )
    assert UrlFilter().apply(pages_df).collect() == pages_df.collect()[:3]
    assert UrlFilter().apply(pages_df.limit(0)).collect() == []
