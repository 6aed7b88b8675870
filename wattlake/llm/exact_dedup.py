"""Exact deduplication of documents using Patricia tries over the full text bytes.

Each trie key is prefixed with the text's length and content hash, so texts sharing that prefix form a subtree. The hash
is only used for partitioning: two texts are duplicates when they reach the same terminal node. Tries are built on both
sides of the shuffle. The map side pre-aggregates a task's duplicates into one row. The reduce side reads one subtree at
a time from Spark's external sorter, which spills to disk if needed, and flushes completed subtrees to the output
whenever the trie exceeds its memory budget.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.batches import map_rows
from wattlake.llm.columns import ascii_lower, make_struct, null_to_empty
from wattlake.llm.trie import PatriciaTrie, Terminal
from wattlake.operators.skew import SkewProfile, detect_skew, lookup_join
from wattlake.sources.scratch import materialize

# Key prefix layout: length (4 bytes), hash (8 bytes), salt (4 bytes).
_SUBTREE_BYTES = 16
# Each id is wrapped in a struct because it may be null.
_MEMBERS = "members array<struct<id: bigint>>"


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ignore_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Each duplicate group keeps its smallest id, or its largest with ``keep_largest``. ``ignore_case`` lowercases ASCII
    letters before both comparing and hashing. Each task's trie uses about ``trie_bytes``, plus the current subtree.

    Null text is treated as empty, and texts are compared in full regardless of length. A null id represents a group
    only if the group has no other id. Duplicate rows all count towards ``group_size``, and every row whose id equals
    its group's ``keep_id`` is marked ``kept``. Other columns are ignored. Empty input returns an empty result.
    """

    def apply_id_order(id_col: Column) -> Column:
        """Reverse the id order with bitwise NOT if ``keep_largest`` is set. Applying it twice restores the id."""
        return F.bitwise_not(id_col) if keep_largest else id_col

    text = null_to_empty("text")
    hashed_df = docs.select(
        apply_id_order(F.col("doc_id").cast("long")).alias("id"),
        (ascii_lower(text) if ignore_case else text).cast("binary").alias("content"),
    ).withColumns(
        {"length": F.length("content"), "hash": _content_hash(F.col("content"))}
    )
    skew_profile = detect_skew(hashed_df, ["length", "hash"])
    keyed_df = hashed_df.select(
        _subtree_key(skew_profile).alias("subtree"),
        "content",
        F.array(F.struct("id")).alias("members"),
    )

    pre_aggregated_df = map_rows(
        keyed_df,
        partial(_pre_aggregate_duplicates, budget=trie_bytes),
        f"subtree binary, content binary, {_MEMBERS}",
    )
    groups_df = map_rows(
        pre_aggregated_df.repartition("subtree").sortWithinPartitions("subtree"),
        partial(_find_representatives, budget=trie_bytes),
        f"text_sha256 string, owner long, copies long, {_MEMBERS}",
    )
    if skew_profile.hot:
        groups_df = _merge_salted_groups(materialize(groups_df).frame)
    return groups_df.select("*", F.inline("members")).select(
        apply_id_order(F.col("id")).alias("doc_id"),
        apply_id_order(F.col("owner")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("owner")).alias("kept"),
        "text_sha256",
    )


def _content_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _subtree_key(skew_profile: SkewProfile) -> Column:
    """Build a row's trie key prefix, salting duplicate groups too large for one task across several subtrees."""
    num_salts = F.when(
        skew_profile.key_hash().isin(list(skew_profile.hot)),
        max(skew_profile.hot.values(), default=1),
    ).otherwise(1)
    key_parts = (
        (F.col("length"), 4),
        (F.col("hash"), 8),
        (F.pmod(F.hash("id"), num_salts), 4),
    )
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(value), 2 * num_bytes, "0")
                for value, num_bytes in key_parts
            )
        )
    )


def _iter_trie_terminals(
    rows: Iterator[tuple], budget: int
) -> Iterator[tuple[bytes, Terminal]]:
    trie = PatriciaTrie()
    for subtree, subtree_rows in groupby(rows, itemgetter(0)):
        for _, content, members in subtree_rows:
            trie.insert(subtree + content, [member["id"] for member in members])
        if trie.size > budget:
            yield from trie.drain()
    yield from trie.drain()


def _pre_aggregate_duplicates(rows: Iterator[tuple], budget: int) -> Iterator[tuple]:
    for key, terminal in _iter_trie_terminals(rows, budget):
        yield key[:_SUBTREE_BYTES], key[_SUBTREE_BYTES:], [
            (member,) for member in terminal.members
        ]


def _find_representatives(rows: Iterator[tuple], budget: int) -> Iterator[tuple]:
    for key, terminal in _iter_trie_terminals(rows, budget):
        digest = hashlib.sha256(key[_SUBTREE_BYTES:]).hexdigest()
        yield digest, terminal.owner, len(terminal.members), [
            (member,) for member in terminal.members
        ]


def _merge_salted_groups(groups_df: DataFrame) -> DataFrame:
    """Set the overall representative id and group size on each salted subgroup, matching them by SHA-256."""
    merged_df = (
        groups_df.groupBy("text_sha256")
        .agg(
            make_struct(owner=F.min("owner"), copies=F.sum("copies")).alias("whole"),
            F.count("*").alias("slices"),
        )
        .filter(F.col("slices") > 1)
    )
    joined_df = lookup_join(groups_df, merged_df, ["text_sha256"], "left")
    return joined_df.withColumns(
        {name: F.coalesce(F.col("whole")[name], name) for name in ("owner", "copies")}
    )
