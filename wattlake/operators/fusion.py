"""Operators on ranked search hits: content deduplication, reciprocal rank fusion (RRF) and chunk lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import digest
from wattlake.operators.ordered import with_row_number
from wattlake.operators.skew import SkewProfile, detect_skew, salted_join
from wattlake.sources.scratch import FrameLike, materialize_bounded, materialize

# The damping constant of reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).
RANK_CONSTANT = 60
FUSED_DECIMALS = 9

_DIGEST_BYTES = 40


def appearance() -> Column:
    """Pack ``retriever_no`` and ``hit_rank`` into a single sort key that orders the hits of a search."""
    return F.shiftleft(F.col("retriever_no").cast("long"), 32) + (
        F.col("hit_rank").cast("long") + (1 << 31)
    )


def fused_order() -> list[Column]:
    """Return the sort keys for ``compute_rrf_scores`` output: score descending, ties broken by first appearance."""
    return [-F.round("score", FUSED_DECIMALS), F.col("appearance")]


def compute_rrf_scores(
    hits: DataFrame, search_skew: SkewProfile, rank_constant: int = RANK_CONSTANT
) -> DataFrame:
    """Compute the RRF ``score`` and first ``appearance`` of each chunk per search. Duplicate hits count once."""
    valid_hits = hits.filter(F.col("chunk_id").isNotNull()).select(
        *search_skew.keys, "retriever_no", "hit_rank", "chunk_id"
    )
    reciprocal_rank = F.try_divide(
        F.lit(1.0), F.col("hit_rank").cast("long") + rank_constant
    )
    return (
        search_skew.gather(valid_hits)
        .distinct()
        .groupBy(*search_skew.keys, "chunk_id")
        .agg(
            F.sum(reciprocal_rank).alias("score"),
            F.min(appearance()).alias("appearance"),
        )
    )


def fuse_rankings(
    hits: DataFrame, search_col: str = "search_id", rank_constant: int = RANK_CONSTANT
) -> DataFrame:
    """Fuse the results of any number of retrievers into one complete ranking per search using RRF."""
    search_skew = detect_skew(hits, [search_col])
    return with_row_number(
        compute_rrf_scores(hits, search_skew, rank_constant),
        search_skew,
        fused_order(),
        "fused_rank",
    ).drop("appearance")


def fetch_chunks(
    hits: FrameLike, chunks: DataFrame, *columns: str | Column
) -> DataFrame:
    """Join chunk ``columns`` onto the hits, dropping unmatched hits. The columns are evaluated once per chunk.

    If ``hits`` is small enough to broadcast, ``chunks`` is pruned with a semi join so the full table is never shuffled.
    """
    hits = materialize(hits)
    if hits.is_small:
        chunks = chunks.join(
            hits.for_join(hits.frame.select("chunk_id")), "chunk_id", "left_semi"
        )
    return salted_join(
        hits.frame, chunks.select("chunk_id", *columns), detect_skew(hits, ["chunk_id"])
    )


def compute_content_digests(chunks: DataFrame) -> DataFrame:
    """Return each ``chunk_id`` with the digest of its text as ``content``, materialized to avoid recomputation."""
    return materialize(
        chunks.select("chunk_id", digest(F.col("chunk_text")).alias("content"))
    ).frame


def deduplicate_hits_by_content(
    hits: FrameLike, content_digests: DataFrame, ranking_keys: Sequence[str]
) -> DataFrame:
    """Map each hit to a canonical ``resolved_chunk_id``: the highest id among chunks with identical text.

    ``content_digests`` has the schema returned by ``compute_content_digests``. Hits with no stored text are dropped,
    and ``resolved_rank`` renumbers the remaining hits of each ranking from 1.
    """
    hits = materialize(hits)
    digests = content_digests.select("chunk_id", "content").dropna()
    matched_hits = materialize_bounded(
        fetch_chunks(hits, digests, "content"),
        hits.rows,
        hits.bytes + _DIGEST_BYTES * hits.rows,
    )
    if matched_hits.is_small:
        digests = digests.join(
            matched_hits.for_join(matched_hits.frame.select("content")),
            "content",
            "left_semi",
        )
    canonical_ids = digests.groupBy("content").agg(
        F.max("chunk_id").alias("resolved_chunk_id")
    )
    resolved = salted_join(
        matched_hits.frame, canonical_ids, detect_skew(matched_hits, ["content"])
    )
    ranked = with_row_number(
        resolved, detect_skew(matched_hits, ranking_keys), ["hit_rank"], "resolved_rank"
    )
    return ranked.select(*hits.frame.columns, "resolved_chunk_id", "resolved_rank")
