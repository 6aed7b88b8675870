"""Evaluate question-answering settings against human relevance judgments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import safe_divide
from wattlake.operators.evaluation import compute_ranking_metrics
from wattlake.operators.frames import union_all
from wattlake.operators.rerank import rerank_by_score, score_pairs
from wattlake.operators.skew import SkewProfile
from wattlake.plans.answering import QuestionAnswerer
from wattlake.session import run_concurrently


def compare_settings(
    answerer: QuestionAnswerer,
    questions: DataFrame,
    relevant_chunks: DataFrame,
    ks: Sequence[int],
    fusion_constants: Sequence[int],
    top_ns: Sequence[int],
) -> DataFrame:
    """Grid-search ``k``, ``fusion_constant`` and ``top_n``, returning one row of mean metrics per combination.

    ``fused_ndcg`` is NDCG@5 of the fused ranking, ``cited_precision`` is precision at ``top_n``, and ``answered_share``
    is the fraction of questions that cite a relevant chunk. Retrieval runs only once, with the largest ``k``, and each
    question-chunk pair is scored only once.
    """
    spark = questions.sparkSession
    grid = list(product(ks, fusion_constants))
    candidates = replace(answerer, k=max(ks)).retrieve(questions)
    rankings = run_concurrently(
        spark, *(partial(candidates.fuse, *setting) for setting in grid)
    )
    fused = union_all(
        hits.frame.drop("score").withColumn("setting", F.lit(i))
        for i, hits in enumerate(rankings)
    )

    hits = fused.withColumnRenamed("fused_rank", "hit_rank")
    metrics = compute_ranking_metrics(
        hits, questions, relevant_chunks, "setting", range(len(grid))
    )
    mean_metrics = metrics.groupBy("setting").agg(
        F.avg("ndcg").alias("fused_ndcg"), F.count("*").alias("questions")
    )

    join_keys = ["query_id", "chunk_id"]
    exploded_top_n = F.explode(F.lit(list(top_ns))).alias("top_n")
    scores = score_pairs(
        fused.select(*join_keys).distinct(),
        answerer.embedded(questions),
        answerer.chunks,
        answerer.scorer,
    )
    reranked = rerank_by_score(
        fused.join(scores, join_keys),
        SkewProfile(["setting", "query_id"]),
        "fused_rank",
    )
    relevant_citations = (
        reranked.join(relevant_chunks, join_keys)
        .select("*", exploded_top_n)
        .filter(F.col("new_rank") <= F.col("top_n"))
    )
    citation_counts = relevant_citations.groupBy("setting", "top_n").agg(
        F.count("*").alias("relevant"), F.count_distinct("query_id").alias("answered")
    )

    settings = spark.range(len(grid), numPartitions=1).select(
        F.col("id").cast("int").alias("setting"), exploded_top_n
    )
    k, fusion_constant = (
        F.lit(list(values))[F.col("setting")] for values in zip(*grid)
    )
    return (
        settings.join(mean_metrics, "setting", "left")
        .join(citation_counts, ["setting", "top_n"], "left")
        .select(
            k.alias("k"),
            fusion_constant.alias("fusion_constant"),
            "top_n",
            F.coalesce("fused_ndcg", F.lit(0.0)).alias("fused_ndcg"),
            safe_divide(F.col("relevant"), F.col("top_n") * F.col("questions")).alias(
                "cited_precision"
            ),
            safe_divide(F.col("answered"), F.col("questions")).alias("answered_share"),
        )
    )
