"""Find near-duplicate lines with a partition-based edit-distance similarity join.

If a line is split into ``max_edits + 1`` segments, at least one survives ``max_edits`` edits unchanged. Each line is
therefore indexed by its length and segments, and probes that index with the few substrings that could align with a
near-duplicate's segment (Li, Deng, Wang and Feng, 2011). Candidates are then verified by edit distance.

Skewed buckets, where many lines share a segment (e.g. templated text), are not compared pairwise. They are split
recursively without losing any matching pair, and a line stops probing as soon as an earlier match is found.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import split_chars, make_struct, int_div
from wattlake.llm.edit_distance import bounded_edit_distance, common_prefix_length
from wattlake.operators.frames import union_all
from wattlake.operators.skew import lookup_join
from wattlake.session import get_shuffle_partitions
from wattlake.sources.scratch import materialize

# Target number of indexed lines per verification block. A segment shared by more lines than this is skewed.
_BLOCK_LINES = 32
# A block with more probing lines than this is replicated across salt values (lanes) to spread the work over tasks.
_LANE_VISITORS = 64
_LANES_PER_TASK = 4
# Splitting a skewed bucket has its own overhead, so stop once it is down to this many blocks.
_MAX_BLOCKS = 16
_LISTED_CHARACTERS = 400
_BLOCKS_PER_SPLIT = 4
# Block splitting does not prune pairs by itself but always terminates. Another strategy is only chosen if it leaves
# less than this fraction of the block split's candidate pairs.
_REQUIRED_GAIN = 0.75


@dataclass(frozen=True)
class _Probe:
    """Substring to match against ``segment`` of a line ``gap`` characters shorter, offset by ``shift`` from its start."""

    segments: int
    gap: int
    segment: int
    shift: int

    @property
    def is_own_segment(self) -> bool:
        return self.gap == 0 and self.shift == 0

    def span(self, length: Column) -> tuple[Column, Column]:
        """Return the one-based start position and the length of the substring."""
        start, end = (
            int_div(
                (length - self.gap).cast("long") * (self.segment + n), self.segments
            )
            for n in (0, 1)
        )
        return (start + self.shift + 1).cast("int"), (end - start).cast("int")

    def key(self, text: Column, length: Column) -> Column:
        return F.xxhash64(
            length - self.gap, F.lit(self.segment), F.substr(text, *self.span(length))
        )


def _build_probes(max_edits: int, gaps: range) -> list[_Probe]:
    """Build the probes for the given length differences.

    Some unchanged segment is preceded by as many edits as segments, which bounds its shift from both ends of the line.
    """
    return [
        _Probe(max_edits + 1, gap, segment, shift)
        for gap in gaps
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(gap - shift) <= max_edits - segment
    ]


def find_duplicate_lines(
    lines_df: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """Return the ``place`` of every ``line`` that equals, or is within ``max_edits`` of, a line with a smaller place.

    Lines shorter than ``min_fuzzy_length`` only match exact duplicates. The same place may be returned more than once.
    Lines are shuffled as hashes; the full text is only shuffled for lines that share a segment with another line.
    """
    line, length = F.col("line"), F.col("length")
    probes = _build_probes(max_edits, range(max_edits + 1))
    probe_keys = F.when(
        length >= min_fuzzy_length,
        F.array(*(probe.key(line, length) for probe in probes)),
    )
    hash_cols = {"high": F.xxhash64(line), "low": F.xxhash64(F.lit(1), line)}
    hashed_df = lines_df.withColumns(
        {**hash_cols, "length": F.length(line)}
    ).withColumn("keys", probe_keys)
    distinct_df = materialize(
        hashed_df.groupBy(*hash_cols).agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("keys").alias("keys"),
        )
    ).frame

    dup_hashes_df = distinct_df.filter(F.col("copies") > 1).select(*hash_cols, "first")
    exact_dups_df = lookup_join(
        hashed_df.select(*hash_cols, "place"), dup_hashes_df, list(hash_cols)
    ).filter(F.col("place") != F.col("first"))

    own_segment_indexes = [i for i, probe in enumerate(probes) if probe.is_own_segment]
    entries_df = distinct_df.select(
        F.col("first").alias("place"), F.posexplode("keys").alias("probe", "bucket")
    ).select(
        "bucket", "place", F.col("probe").isin(own_segment_indexes).alias("indexed")
    )
    return union_all(
        [
            exact_dups_df.select("place"),
            *_find_fuzzy_duplicates(entries_df, lines_df, max_edits),
        ]
    )


def _find_fuzzy_duplicates(
    entries_df: DataFrame, lines_df: DataFrame, max_edits: int
) -> Iterator[DataFrame]:
    buckets_df = (
        entries_df.groupBy("bucket")
        .agg(F.count("*").alias("probes"), F.count_if("indexed").alias("partners"))
        .filter((F.col("probes") > 1) & (F.col("partners") > 0))
    )
    hits = materialize(lookup_join(entries_df, buckets_df, ["bucket"]))
    if not hits.rows:
        return
    is_skewed = F.col("partners") > _BLOCK_LINES
    candidates = materialize(
        hits.frame.groupBy("place").agg(F.max(is_skewed).alias("in_crowd"))
    )
    texts_df = materialize(
        lines_df.join(candidates.for_join(), "place").distinct()
    ).frame
    non_skewed_df = hits.frame.filter(~is_skewed)
    yield _verify_candidates(
        non_skewed_df, non_skewed_df.filter("indexed"), texts_df, max_edits
    )
    if not candidates.frame.filter("in_crowd").isEmpty():
        yield from _search_skewed_buckets(texts_df.filter("in_crowd"), max_edits)


def _verify_candidates(
    probing: DataFrame, indexed: DataFrame, texts_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the later ``place`` of each pair of lines that share a ``bucket`` and are within ``max_edits``.

    The ``probes`` and ``partners`` columns hold each bucket's probing and indexed line counts. A probing line is
    shuffled once per block of its bucket, so candidate pairs are never materialized as rows.
    """
    place = F.col("place")
    line = F.col("line")
    num_blocks = F.ceil(F.col("partners") / _BLOCK_LINES)
    max_salts = _LANES_PER_TASK * get_shuffle_partitions(texts_df.sparkSession)
    num_salts = F.least(F.ceil(F.col("probes") / _LANE_VISITORS), F.lit(max_salts))
    blocks_df = (
        indexed.join(texts_df, "place")
        .groupBy("bucket", "probes", F.pmod(F.hash(place), num_blocks).alias("block"))
        .agg(F.collect_list(F.struct(place, line)).alias("others"))
        .select(
            "bucket",
            "block",
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane"),
            "others",
        )
    )
    salted_probes_df = (
        probing.join(texts_df, "place")
        .withColumn("lane", F.pmod(F.xxhash64(place), num_salts))
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    )

    def is_match(other: Column) -> Column:
        return bounded_edit_distance(line, other.line, max_edits).isNotNull()

    has_earlier_match = F.exists(
        "others", lambda other: (other.place < place) & is_match(other)
    )
    # A shorter line may not have probed for this one, so check later, shorter lines from this side.
    later_shorter = F.filter(
        "others",
        lambda other: (other.place > place) & (F.length(other.line) < F.length(line)),
    )
    dup_places = F.array_compact(
        F.array_append(
            F.filter(later_shorter, is_match).place, F.when(has_earlier_match, place)
        )
    )
    return salted_probes_df.join(blocks_df, ["bucket", "block", "lane"]).select(
        F.explode(dup_places).alias("place")
    )


def _search_skewed_buckets(texts_df: DataFrame, max_edits: int) -> Iterator[DataFrame]:
    """Yield duplicates from skewed buckets, splitting each level by the strategy that leaves the fewest pairs.

    A bucket member is ``indexed`` if other lines can match against it there, and ``probing`` until an earlier match is
    found for it. Its ``rest`` is the line with the content common to the whole bucket removed.
    """
    alphabet = _most_frequent_chars(texts_df)
    initial_cols = {
        "parent": F.lit(0),
        "indexed": F.lit(True),
        "probing": F.lit(True),
        "rest": F.col("line"),
    }
    members_df = texts_df.withColumns(initial_cols)
    for level in count():
        options = _char_class_split_options(alphabet, max_edits, level)
        if level:
            options += _segment_split_options(max_edits) + _block_split_options(level)
        bucketed_df = materialize(_split_buckets(members_df, options)).frame

        # In a skewed bucket, compare only against the earliest line. This resolves a true duplicate cluster in one pass.
        indexed_df = bucketed_df.filter(
            F.col("indexed")
            & (~F.col("crowded") | (F.col("place") == F.col("earliest")))
        )
        matched = materialize(
            _verify_candidates(
                bucketed_df.filter("probing"), indexed_df, texts_df, max_edits
            ).distinct()
        )
        yield matched.frame

        skewed_df = bucketed_df.filter("crowded")
        if skewed_df.isEmpty():
            return
        skewed_df = skewed_df.join(
            matched.for_join(matched.frame.withColumn("settled", F.lit(True))),
            "place",
            "left",
        )
        skewed_df = skewed_df.withColumn(
            "probing", F.col("probing") & F.col("settled").isNull()
        )
        members_df = materialize(
            _strip_common_affixes(skewed_df.filter(F.col("indexed") | F.col("probing")))
        ).frame


def _split_buckets(members_df: DataFrame, options: list[Column]) -> DataFrame:
    """Split each ``parent`` using its cheapest strategy (``way``), dropping buckets with no candidate pairs."""
    option = F.col("option")
    entries_df = members_df.withColumn("option", F.explode(F.array(*options))).select(
        "parent",
        option.way.alias("way"),
        F.xxhash64("parent", option.way, option.key).alias("bucket"),
        "place",
        "probing",
        (F.col("indexed") & option.indexed).alias("indexed"),
        F.overlay("rest", F.lit(""), option.start, option.size).alias("rest"),
    )
    entries_df = entries_df.filter(F.col("indexed") | F.col("probing"))
    buckets_df = materialize(
        entries_df.groupBy("parent", "way", "bucket").agg(
            F.count_if("indexed").alias("partners"),
            F.count_if("probing").alias("probes"),
            F.min(F.when(F.col("indexed"), F.col("place"))).alias("earliest"),
            F.max(F.when(F.col("probing"), F.col("place"))).alias("latest"),
        )
    ).frame
    has_pair = F.col("earliest") < F.col("latest")
    cost_factor = F.when(F.col("way") == "block", _REQUIRED_GAIN).otherwise(1.0)
    weighted_pairs = F.when(
        has_pair, cost_factor * F.col("partners") * F.col("probes")
    ).otherwise(0.0)
    costs_df = buckets_df.groupBy("parent", "way").agg(
        F.sum(weighted_pairs).alias("pairs")
    )
    best_strategy_df = costs_df.groupBy("parent").agg(
        F.min_by("way", F.struct("pairs", "way")).alias("way")
    )
    selected_df = buckets_df.filter(has_pair).join(best_strategy_df, ["parent", "way"])
    is_skewed = F.least("partners", "probes") > _MAX_BLOCKS * _BLOCK_LINES
    num_indexed = F.when(is_skewed, 1).otherwise(F.col("partners"))
    selected_df = selected_df.select(
        "bucket",
        "earliest",
        "probes",
        is_skewed.alias("crowded"),
        num_indexed.alias("partners"),
    )
    bucketed_df = lookup_join(entries_df.drop("parent", "way"), selected_df, ["bucket"])
    return bucketed_df.withColumn("rest", F.when(F.col("crowded"), F.col("rest")))


def _make_split_option(
    way: str,
    key: Column,
    indexed: Column,
    strip_span: tuple[Column, Column] | None = None,
) -> Column:
    start, size = strip_span or (F.lit(1), F.lit(0))
    return make_struct(way=F.lit(way), key=key, indexed=indexed, start=start, size=size)


def _segment_split_options(max_edits: int) -> list[Column]:
    """Build options that reapply segment partitioning to ``rest``, separating templated lines by their field values."""
    rest, length = F.col("rest"), F.length("rest")
    return [
        _make_split_option(
            "segment",
            probe.key(rest, length),
            F.lit(probe.is_own_segment),
            probe.span(length),
        )
        for probe in _build_probes(max_edits, range(-max_edits, max_edits + 1))
    ]


def _char_class_split_options(
    alphabet: list[str], max_edits: int, level: int
) -> list[Column]:
    """Build options that key each line by its subsequence in each of ``2 * max_edits + 1`` character classes.

    An edit affects at most two classes, so near-duplicates agree on at least one. This separates lines that differ by
    whole words at any position. The classes are roughly balanced by character frequency.
    """
    char_classes = [""] * (2 * max_edits + 1)
    rng = random.Random(level)
    for batch in batched(alphabet, len(char_classes)):
        for char, class_index in zip(
            batch, rng.sample(range(len(char_classes)), len(char_classes))
        ):
            char_classes[class_index] += rf"\x{{{ord(char):x}}}"
    explicit_classes = char_classes[:-1]
    # Lines never contain a newline, so it is a safe placeholder that keeps each regex character class non-empty.
    strip_patterns = [rf"[^\n{chars}]+" for chars in explicit_classes] + [
        rf"[\n{''.join(explicit_classes)}]+"
    ]
    return [
        _make_split_option(
            "class",
            F.xxhash64(F.lit(class_index), F.regexp_replace("rest", pattern, "")),
            F.lit(True),
        )
        for class_index, pattern in enumerate(strip_patterns)
    ]


def _block_split_options(level: int) -> list[Column]:
    """Build options that hash-partition the indexed lines into blocks and replicate probing lines to every block."""
    block_id = F.pmod(F.xxhash64("place", F.lit(level)), _BLOCKS_PER_SPLIT)
    return [
        _make_split_option("block", F.lit(block).cast("long"), block_id == block)
        for block in range(_BLOCKS_PER_SPLIT)
    ]


def _most_frequent_chars(texts_df: DataFrame) -> list[str]:
    counts_df = (
        texts_df.select(F.explode(split_chars(F.col("line"))).alias("character"))
        .groupBy("character")
        .count()
    )
    top_rows = (
        counts_df.orderBy(F.desc("count"), "character")
        .limit(_LISTED_CHARACTERS)
        .collect()
    )
    return list(dict.fromkeys(row.character[0] for row in top_rows))


def _strip_common_affixes(members_df: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix and make it the next ``parent``. Edit distances are unchanged."""
    rest = F.col("rest")
    bounds_df = members_df.groupBy("bucket").agg(
        make_struct(low=F.min(rest), high=F.max(rest)).alias("head"),
        make_struct(low=F.min(F.reverse(rest)), high=F.max(F.reverse(rest))).alias(
            "tail"
        ),
    )
    affixes_df = bounds_df.withColumns(
        {
            side: common_prefix_length(F.col(side).low, F.col(side).high)
            for side in ("head", "tail")
        }
    )
    middle = F.substr(
        rest, F.col("head") + 1, F.length(rest) - F.col("head") - F.col("tail")
    )
    stripped_df = lookup_join(members_df, affixes_df, ["bucket"]).withColumns(
        {"parent": F.col("bucket"), "rest": middle}
    )
    return stripped_df.groupBy("parent", "place", "rest").agg(
        F.max("indexed").alias("indexed"), F.max("probing").alias("probing")
    )
