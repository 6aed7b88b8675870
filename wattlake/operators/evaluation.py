"""Ranking metrics for evaluating search results against human relevance labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import safe_divide
from wattlake.operators.ordered import top_k
from wattlake.operators.skew import detect_skew, salted_join
from wattlake.sources.scratch import materialize


def get_relevant_pairs(labels: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the (query, chunk) pairs graded above 0 with their maximum ``grade``, limited to stored chunks."""
    max_grades = (
        labels.filter(F.col("grade") > 0)
        .groupBy("query_id", "chunk_id")
        .agg(F.max("grade").alias("grade"))
    )
    return salted_join(
        max_grades,
        chunks.select("chunk_id"),
        detect_skew(labels, ["chunk_id"]),
        "left_semi",
    )


def _dcg(rank_col: str) -> Column:
    return F.sum(F.col("grade") / F.log2(F.col(rank_col) + 1))


def compute_ranking_metrics(
    hits: DataFrame,
    questions: DataFrame,
    relevant_pairs: DataFrame,
    variant_col: str,
    variants: Sequence,
    k: int = 5,
) -> DataFrame:
    """Compute ``precision``, ``reciprocal_rank`` and ``ndcg`` at ``k`` per non-null question and search variant.

    ``variant_col`` names the column of ``hits`` that identifies which of the ``variants`` returned each hit. An empty
    result list scores 0 on all metrics.
    """
    hits = materialize(
        hits.select(variant_col, "query_id", "hit_rank", "chunk_id").filter(
            F.col("hit_rank") <= k
        )
    )
    hit_stats = (
        relevant_pairs.join(hits.for_join(), ["query_id", "chunk_id"])
        .groupBy("query_id", variant_col)
        .agg(
            F.count("*").alias("found"),
            F.min("hit_rank").alias("first_found"),
            _dcg("hit_rank").alias("gain"),
        )
    )
    ideal_ranking = top_k(relevant_pairs, ["query_id"], [F.desc("grade")], k, "place")
    ideal_dcg = ideal_ranking.groupBy("query_id").agg(_dcg("place").alias("best_gain"))
    exploded_variants = F.explode(F.lit(list(variants))).alias(variant_col)
    query_variants = questions.filter(F.col("question").isNotNull()).select(
        "query_id", exploded_variants
    )
    return (
        query_variants.join(hit_stats, ["query_id", variant_col], "left")
        .join(ideal_dcg, "query_id", "left")
        .select(
            "query_id",
            variant_col,
            safe_divide(F.col("found"), F.lit(k)).alias("precision"),
            safe_divide(F.lit(1), F.col("first_found")).alias("reciprocal_rank"),
            safe_divide(F.col("gain"), F.col("best_gain")).alias("ndcg"),
        )
    )
