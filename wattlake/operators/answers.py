"""Hybrid search and templated answers that cite their sources. No language model is involved."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.operators.frames import union_all
from wattlake.operators.fusion import (
    RANK_CONSTANT,
    fetch_chunks,
    fused_order,
    compute_rrf_scores,
    deduplicate_hits_by_content,
)
from wattlake.operators.ordered import top_k
from wattlake.operators.skew import SkewProfile, detect_skew, lookup_join, salted_join
from wattlake.sources.scratch import FrameLike

# Templates for a single cited source and for the full answer.
SOURCE_TEMPLATE = "[Source {number} | page {page}]\n{text}"
ANSWER_TEMPLATE = (
    "\nBased on the retrieved documents:\n\n"
    "Question:\n{question}\n\n"
    "Relevant information:\n{context}\n\n"
    "Answer:\nThe answer is generated from the retrieved energy management documents.\n"
)


def render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with a column. Substituted values are inserted verbatim, never parsed."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts += [F.lit(literal), values[name]] if name else [F.lit(literal)]
    return F.concat(*parts)


def resolve_vector_hits(vector_hits: FrameLike, contents: DataFrame) -> DataFrame:
    """Prepare each question's vector hits for rank fusion: drop chunks without text and deduplicate by content.

    ``vector_rank`` holds each hit's original rank.
    """
    resolved = deduplicate_hits_by_content(vector_hits, contents, ["query_id"])
    ranks = resolved.select(
        "query_id", "resolved_rank", "resolved_chunk_id", "hit_rank"
    )
    return ranks.toDF("query_id", "hit_rank", "chunk_id", "vector_rank")


def fuse_hit_lists(
    *hit_lists: DataFrame, k: int = 5, constant: int = RANK_CONSTANT
) -> DataFrame:
    """Return the top ``k`` chunks per question by reciprocal rank fusion of the lists. Ties favor the earlier list."""
    retriever_hits = [
        hits.select(
            "query_id",
            F.lit(retriever_no).alias("retriever_no"),
            "hit_rank",
            "chunk_id",
        )
        for retriever_no, hits in enumerate(hit_lists)
    ]
    scores = compute_rrf_scores(
        union_all(retriever_hits), SkewProfile(["query_id"]), constant
    )
    top_hits = top_k(scores, ["query_id"], fused_order(), k, "fused_rank")
    return top_hits.select("query_id", "fused_rank", "chunk_id", "score")


def build_context(sources: DataFrame, key: str) -> DataFrame:
    """Aggregate the few sources per ``key``, ordered by ``source_no``, into ``source_chunk_ids`` and a ``context``."""
    block = render_template(
        SOURCE_TEMPLATE,
        number=F.col("source_no").cast("string"),
        page=F.coalesce(F.col("page").cast("string"), F.lit("unknown")),
        text=F.coalesce("chunk_text", F.lit("")),
    )
    citations = F.sort_array(
        F.collect_list(F.struct("source_no", "chunk_id", block.alias("block")))
    ).alias("cited")
    context = F.array_join("cited.block", "\n\n").alias("context")
    return (
        sources.groupBy(key)
        .agg(citations)
        .select(key, F.col("cited.chunk_id").alias("source_chunk_ids"), context)
    )


def render_answers(
    questions: DataFrame,
    contexts: DataFrame,
    skew: SkewProfile,
    template: str = ANSWER_TEMPLATE,
) -> DataFrame:
    """Add ``source_chunk_ids``, ``context`` and ``answer`` to every ``question``, including those without sources."""
    joined = salted_join(questions, contexts, skew, "left").withColumns(
        {
            "source_chunk_ids": F.coalesce("source_chunk_ids", F.array()),
            "context": F.coalesce("context", F.lit("")),
        }
    )
    return joined.withColumn(
        "answer",
        render_template(template, question=F.col("question"), context=F.col("context")),
    )


def answer_logged_searches(
    hits: DataFrame,
    questions: DataFrame,
    chunks: DataFrame,
    top_n: int = 3,
    template: str = ANSWER_TEMPLATE,
) -> DataFrame:
    """Answer every logged search from its ``top_n`` fused hits, considering only chunks that still exist."""
    search_skew = detect_skew(hits, ["search_id"])
    valid_hits = salted_join(
        compute_rrf_scores(hits, search_skew),
        chunks.select("chunk_id"),
        detect_skew(hits, ["chunk_id"]),
    )
    top_hits = top_k(
        valid_hits, ["search_id"], fused_order(), top_n, "source_no"
    ).select("search_id", "source_no", "chunk_id")
    contexts = build_context(
        fetch_chunks(top_hits, chunks, "page", "chunk_text"), "search_id"
    )

    question_texts = questions.select("query_id", "question").dropna()
    search_questions = lookup_join(
        hits.select("search_id", "query_id").distinct(), question_texts, ["query_id"]
    )
    return render_answers(search_questions, contexts, search_skew, template).select(
        "search_id",
        "query_id",
        F.size("source_chunk_ids").alias("source_count"),
        "context",
        "answer",
    )
