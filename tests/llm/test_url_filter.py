"""All URLs in this module are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_preserves_columns,
    assert_matches_sql,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, data_dir, frame, get_physical_plan
from wattlake.llm import queries, queries_sql
from wattlake.llm.bloom import BloomCascade
from wattlake.llm.url_filter import filter_urls
from wattlake.sources.scratch import materialize

RULES = [
    *queries.URL_RULES,
    ("a.net", "/xy", "allow"),
    ("b.a.net", "/", "block"),
    (None, "", "block"),
    ("net", None, "?"),
]
CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/1?x=/de/",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
    (
        "http://example.org/en/123#top",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("://com/de/\nhttp://org/", "com", "/de/\nhttp://org/", "com/de/", "block"),
    ("http://É.com?/de/", "É.com", "", None, "allow"),
    ("http://m.casino.example.com/en/", "m.casino.example.com", "/en/", None, "block"),
    (
        "http://m.casino.example.com/fr/",
        "m.casino.example.com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    ("http://b.a.net/xyz", "b.a.net", "/xyz", "b.a.net/", "block"),
    (
        f"http://{'a.' * 30_000}org/{'b' * 60_000}",
        f"{'a.' * 30_000}org",
        f"/{'b' * 60_000}",
        "org/",
        "allow",
    ),
]


def test_multi_level_bloom_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(60_000).toDF("key")
    key = F.col("key")
    cascade = BloomCascade.build(
        materialize(universe_df.filter(key % 7 == 0)), universe_df, max_bytes=20_000
    )
    assert len(cascade.levels) >= 3
    assert universe_df.filter(cascade.contains(key) != (key % 7 == 0)).isEmpty()


@pytest.mark.parametrize("max_bytes, joins", [(1000, False), (0, True)])
def test_applies_rules_and_blocklist_with_cascade_or_join_fallback(
    spark, max_bytes, joins
):
    pages = add_conflicting_columns(
        frame(spark, "url string", [case[:1] for case in CASES * 2])
    )
    rules = frame(spark, "host string, path string, verdict string", RULES)
    blocklist = frame(spark, "host string", [("Casino.example.com",), (None,)])
    result = filter_urls(pages, rules, blocklist, max_cascade_bytes=max_bytes)
    assert (
        bool(re.search("Join|Exchange|Python|from_json", get_physical_plan(result)))
        == joins
    )
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "verdict"), CASES * 2
    )
    assert_preserves_columns(result, pages, "host", "path")


def test_allows_all_urls_without_rules_or_blocklist(spark):
    pages = frame(spark, "url string", [("http://example.org/",)])
    result = filter_urls(
        pages, frame(spark, "host string, path string, verdict string", [])
    )
    assert_rows_equal(result.select("rule", "verdict"), [(None, "allow")])


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, tmp_path, kind):
    pages = (
        [(i % 3 or None, case[0], None) for i, case in enumerate(CASES * 2)]
        if kind == "odd"
        else []
    )
    folder = (
        data_dir("sf0.1") if kind == "sample" else write_corpus(tmp_path, pages=pages)
    )
    assert_matches_sql(
        queries.url_verdicts(spark, folder), folder, queries_sql.URL_VERDICTS_SQL
    )
