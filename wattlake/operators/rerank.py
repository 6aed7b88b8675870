"""Rerank search candidates by scoring (question, chunk) pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import jaccard_similarity, token_set
from wattlake.operators.fusion import appearance, fetch_chunks
from wattlake.operators.ordered import with_row_number
from wattlake.operators.skew import SkewProfile, detect_skew, lookup_join, salted_join
from wattlake.sources.scratch import FrameLike, materialize

PairModel = Callable[[Sequence[tuple[str, str]]], Sequence[float]]


class PairScorer(Protocol):
    """Scores (question, chunk) pairs. Each input is prepared separately, so preprocessing is not repeated per pair."""

    def prepare(self, text: Column, embedding: Column) -> Column:
        """Return the scoring features for one question or chunk."""

    def score(self, question: Column, chunk: Column) -> Column:
        """Return the relevance score for a prepared question and chunk; higher is better."""


class TokenOverlapScorer:
    """The default scorer: Jaccard similarity of the two token sets."""

    def prepare(self, text: Column, embedding: Column) -> Column:
        return token_set(text)

    def score(self, question: Column, chunk: Column) -> Column:
        return jaccard_similarity(question, chunk)


@dataclass(frozen=True)
class BatchScorer:
    """Wraps any model that maps a batch of (question, chunk) texts to scores. ``load`` is called once per task."""

    load: Callable[[], PairModel]

    def prepare(self, text: Column, embedding: Column) -> Column:
        return F.coalesce(text, F.lit(""))

    def score(self, question: Column, chunk: Column) -> Column:
        @F.arrow_udf("double")
        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            model = self.load()
            for questions, chunks in batches:
                yield pa.array(
                    model(list(zip(questions.to_pylist(), chunks.to_pylist())))
                ).cast(pa.float64())

        return score_batches(question, chunk)


def with_pair_inputs(
    pairs: FrameLike,
    questions: DataFrame,
    chunks: DataFrame,
    scorer: PairScorer,
    *passthrough_cols: str,
) -> DataFrame:
    """Add the scorer inputs ``question_side`` and ``chunk_side``, plus any ``passthrough_cols`` from the chunks.

    Pairs with no matching question or chunk are dropped.
    """
    chunk_input = scorer.prepare(F.col("chunk_text"), F.col("embedding")).alias(
        "chunk_side"
    )
    question_input = scorer.prepare(F.col("question"), F.col("embedding")).alias(
        "question_side"
    )
    pairs_with_chunks = fetch_chunks(pairs, chunks, chunk_input, *passthrough_cols)
    return lookup_join(
        pairs_with_chunks, questions.select("query_id", question_input), ["query_id"]
    )


def score_pairs(
    pairs: FrameLike,
    questions: DataFrame,
    chunks: DataFrame,
    scorer: PairScorer,
    *passthrough_cols: str,
) -> DataFrame:
    """Score each pair. Returns the output of ``with_pair_inputs`` with ``score`` replacing the two input columns."""
    pair_inputs = with_pair_inputs(pairs, questions, chunks, scorer, *passthrough_cols)
    score = scorer.score(F.col("question_side"), F.col("chunk_side"))
    return pair_inputs.withColumn("score", score).drop("question_side", "chunk_side")


def rerank_by_score(
    scored: DataFrame, search_skew: SkewProfile, tiebreak_col: str
) -> DataFrame:
    """Rank each search's candidates by descending score as ``new_rank``, breaking ties by ``tiebreak_col``."""
    return with_row_number(
        scored,
        search_skew,
        [F.col("score").isNull(), -F.col("score"), tiebreak_col],
        "new_rank",
    )


def rerank_hits(
    hits: DataFrame,
    questions: DataFrame,
    chunks: DataFrame,
    scorer: PairScorer = TokenOverlapScorer(),
) -> DataFrame:
    """Rerank the distinct chunks returned by any retriever for each logged search.

    Frequent questions retrieve the same chunks repeatedly, so each distinct pair is scored once and joined back.
    """
    pair_keys = ["query_id", "chunk_id"]
    candidates = materialize(
        hits.groupBy("search_id", *pair_keys).agg(
            F.min(appearance()).alias("appearance")
        )
    )
    scores = score_pairs(
        candidates.frame.select(*pair_keys).distinct(), questions, chunks, scorer
    )
    scored = salted_join(candidates.frame, scores, detect_skew(candidates, pair_keys))
    reranked = rerank_by_score(
        scored, detect_skew(candidates, ["search_id", "query_id"]), "appearance"
    )
    return reranked.select("search_id", *pair_keys, "score", "new_rank")
