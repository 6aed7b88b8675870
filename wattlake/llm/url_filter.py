"""Allow or block pages by URL, using a Bloom filter cascade for list lookups.

A URL's candidate keys are the (host suffix, path prefix) pairs that could match a list entry. The cascade is built
over the candidate keys of all input pages, so it has no false positives for them and pages are classified without
a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.bloom import BloomCascade, CascadeTooLargeError
from wattlake.llm.columns import ascii_lower, typed_literal, make_struct, null_to_empty
from wattlake.llm.rows import pack_row, unpack_row
from wattlake.operators.skew import lookup_join
from wattlake.sources.scratch import MaterializedFrame, materialize

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_HOST_KEYWORDS = (
    *("bets", "betting", "casino", "poker"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_KEY_SHAPES_SCHEMA = "array<struct<kind: string, labels: int, path_length: int>>"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path from the end of the host up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, 2)


def build_keyword_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Return each distinct ``host`` that contains a keyword delimited by non-letters (e.g. dots, hyphens, digits)."""
    hosts = pages.select(url_host(F.col("url")).alias("host"))
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    ).distinct()


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    *,
    max_cascade_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule``, and a ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match wins, and ties go to ``block``. If no
    rule matches, ``rule`` is null and the page is blocked only if its host or a parent domain is in ``blocklist``.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path is treated as empty; entries with
    a null host or any other verdict are ignored. Each row is evaluated independently, regardless of its id or URL
    length. Output columns overwrite input columns of the same name. Empty input produces empty output.

    The cascade is serialized with every task. If it would exceed ``max_cascade_bytes`` (about five million entries by
    default), matching falls back to a join, which gives the same result.
    """
    rule_keys = materialize(_build_rule_keys(rules, blocklist))
    parsed = pack_row(pages, host=url_host(F.col("url")), path=url_path(F.col("url")))
    keys = _candidate_url_keys(rule_keys.frame)
    try:
        cascade = BloomCascade.build(
            rule_keys, parsed.select(F.explode(keys).alias("key")), max_cascade_bytes
        )
        rule_matches = F.transform(F.filter(keys, cascade.contains), _precedence)
        matched = parsed.select(
            "*", F.explode(F.array(F.array_max(rule_matches))).alias("best")
        )
    except CascadeTooLargeError:
        matched = _match_by_join(parsed, keys, rule_keys)
    best = F.col("best")
    classified = matched.withColumns(
        {
            "rule": F.when(best.is_rule, best.entry),
            "verdict": F.when(best.blocks, "block").otherwise("allow"),
        }
    )
    return unpack_row(classified, "host", "path", "rule", "verdict")


def _build_rule_keys(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    entries = rules.filter(F.col("verdict").isin("allow", "block")).select(
        "verdict", "host", "path"
    )
    if blocklist is not None:
        entries = entries.union(blocklist.select(F.lit("blocklist"), "host", F.lit("")))
    key = make_struct(
        kind=F.col("verdict"),
        host=ascii_lower(F.col("host")),
        path=null_to_empty("path"),
    )
    return entries.filter(F.col("host").isNotNull()).select(key.alias("key")).distinct()


def _candidate_url_keys(rule_keys: DataFrame) -> Column:
    """Build one candidate key for each distinct (kind, host label count, path length) in ``rule_keys``."""
    shapes = rule_keys.select(
        "key.kind",
        F.size(F.split("key.host", r"\.")).alias("labels"),
        F.length("key.path").alias("path_length"),
    )
    return F.transform(
        typed_literal(
            [shape.asDict() for shape in sorted(shapes.distinct().collect())],
            _KEY_SHAPES_SCHEMA,
        ),
        lambda shape: make_struct(
            kind=shape.kind,
            host=F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape.labels
            ),
            path=F.left("path", shape.path_length),
        ),
    )


def _precedence(key: Column) -> Column:
    entry = F.concat(key.host, key.path)
    return make_struct(
        is_rule=key.kind != "blocklist",
        length=F.length(entry),
        blocks=key.kind != "allow",
        entry=entry,
    )


def _match_by_join(
    parsed: DataFrame, keys: Column, rule_keys: MaterializedFrame
) -> DataFrame:
    url_keys = (
        parsed.select("host", "path").distinct().withColumn("key", F.explode(keys))
    )
    best = (
        lookup_join(url_keys, rule_keys, ["key"])
        .groupBy("host", "path")
        .agg(F.max(_precedence(F.col("key"))).alias("best"))
    )
    return parsed.join(materialize(best).for_join(), ["host", "path"], "left")
