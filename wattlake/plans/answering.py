"""Batch question answering: vector and keyword retrieval, rank fusion, reranking and citation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.models.encoders import Encoder
from wattlake.operators import answers, bm25, dense
from wattlake.operators.fusion import RANK_CONSTANT, fetch_chunks
from wattlake.operators.postings import KeywordIndex
from wattlake.operators.rerank import (
    PairScorer,
    TokenOverlapScorer,
    rerank_by_score,
    score_pairs,
)
from wattlake.operators.skew import SkewProfile
from wattlake.plans.indexing import DocumentIndex
from wattlake.plans.lake import Lake
from wattlake.schemas import EMBEDDING_SIZE
from wattlake.session import run_concurrently
from wattlake.sources.scratch import MaterializedFrame, materialize_bounded, materialize

# Upper bound on the size of one hit row: ids, ranks and a score.
_HIT_BYTES = 96


class RetrievalResult(NamedTuple):
    """Each retriever's ranked hits, the vector hits resolved for fusion, and an upper bound on their row counts."""

    vector: DataFrame
    keyword: DataFrame
    resolved: DataFrame
    most_hits: int

    def fuse(self, k: int, constant: int = RANK_CONSTANT) -> MaterializedFrame:
        """Fuse the hit lists into the top ``k`` chunks per question. ``k`` must not exceed the number retrieved."""
        hit_lists = self.resolved.filter(
            F.col("vector_rank") <= k
        ), self.keyword.filter(F.col("hit_rank") <= k)
        return _materialize_hits(
            answers.fuse_hit_lists(*hit_lists, k=k, constant=constant), self.most_hits
        )


def _materialize_hits(hits: DataFrame, max_hits: int) -> MaterializedFrame:
    return materialize_bounded(hits, max_hits, max_hits * _HIT_BYTES)


@dataclass(frozen=True)
class QuestionAnswerer:
    """Answers non-null questions from a table of chunks.

    If ``keywords`` is not given, the keyword index is rebuilt on every call. Questions are embedded with ``encoder``
    if one is given; otherwise they must have an ``embedding`` column. Each retriever and the fusion step keep ``k``
    chunks, of which the ``top_n`` best after reranking are cited. A higher ``fusion_constant`` gives the top ranks
    less weight.
    """

    chunks: DataFrame
    keywords: KeywordIndex | None = None
    encoder: Encoder | None = None
    scorer: PairScorer = TokenOverlapScorer()
    k: int = 5
    top_n: int = 3
    fusion_constant: int = RANK_CONSTANT
    template: str = answers.ANSWER_TEMPLATE
    embedding_size: int = EMBEDDING_SIZE

    @classmethod
    def over(cls, index: DocumentIndex, **settings) -> QuestionAnswerer:
        """Create an answerer from a saved document index, using its encoder.

        Raises ``IndexMismatchError`` if the index was built with a different encoder.
        """
        index.check_encoder()
        view = index.read()
        return cls(view.chunks, view.keywords, index.encoder, **settings)

    def retrieve(self, questions: DataFrame) -> RetrievalResult:
        """Run the vector and keyword retrievers concurrently."""
        return self._retrieve(materialize(self.embedded(questions)))

    def search(self, questions: DataFrame) -> DataFrame:
        """Return each question's top chunks from hybrid vector and keyword search, with their page and text."""
        fused = self.retrieve(questions).fuse(self.k, self.fusion_constant)
        return fetch_chunks(fused, self.chunks, "page", "chunk_text").select(
            *fused.frame.columns, "page", "chunk_text"
        )

    def rank(self, questions: DataFrame) -> DataFrame:
        """Return each question's fused chunks with their page and text, reranked by the scorer as ``new_rank``."""
        queries = materialize(self.embedded(questions))
        fused = self._retrieve(queries).fuse(self.k, self.fusion_constant)
        candidates = fused.derive(fused.frame.drop("score"))
        scored = score_pairs(
            candidates, queries.frame, self.chunks, self.scorer, "page", "chunk_text"
        )
        return rerank_by_score(scored, SkewProfile(["query_id"]), "fused_rank")

    def sources(self, ranked: DataFrame) -> DataFrame:
        """Return the ``top_n`` rows per question from ``rank`` as citations, numbered by ``source_no``."""
        return ranked.filter(F.col("new_rank") <= self.top_n).withColumnRenamed(
            "new_rank", "source_no"
        )

    def answer(
        self, questions: DataFrame, ranked: DataFrame | None = None
    ) -> DataFrame:
        """Return each question's ``source_chunk_ids`` and ``answer``, reusing the output of ``rank`` if given."""
        sources = self.sources(self.rank(questions) if ranked is None else ranked)
        queries = questions.select("query_id", "question").dropna()
        context = answers.build_context(sources, "query_id")
        rendered = answers.render_answers(
            queries, context, SkewProfile(["query_id"]), self.template
        )
        return rendered.select("query_id", "source_chunk_ids", "answer")

    def embedded(self, questions: DataFrame) -> DataFrame:
        """Return the non-null questions with their embeddings."""
        queries = questions.filter(F.col("question").isNotNull())
        return (
            queries
            if self.encoder is None
            else queries.withColumn("embedding", self.encoder(F.col("question")))
        )

    def _retrieve(self, queries: MaterializedFrame) -> RetrievalResult:
        spark = queries.frame.sparkSession
        max_hits = queries.rows * self.k
        vector_hits, keyword_index = run_concurrently(
            spark,
            lambda: _materialize_hits(
                dense.find_nearest_chunks(
                    queries, self.chunks, self.k, self.embedding_size
                ),
                max_hits,
            ),
            lambda: self.keywords or KeywordIndex.of(self.chunks),
        )
        resolved_hits, keyword_hits = run_concurrently(
            spark,
            lambda: _materialize_hits(
                answers.resolve_vector_hits(vector_hits, keyword_index.chunks), max_hits
            ),
            lambda: _materialize_hits(
                bm25.search(keyword_index, queries, self.k), max_hits
            ),
        )
        return RetrievalResult(
            vector_hits.frame, keyword_hits.frame, resolved_hits.frame, max_hits
        )


def store_answers(answerer: QuestionAnswerer, questions: DataFrame, lake: Lake) -> int:
    """Overwrite the lake's rankings and answers tables. Returns the number of answers."""
    lake.rankings.overwrite(answerer.rank(questions))
    return lake.answers.overwrite(answerer.answer(questions, lake.rankings.read()))


def answer_from_documents(
    documents: DataFrame,
    questions: DataFrame,
    lake: Lake,
    index: DocumentIndex | None = None,
    **settings,
) -> int:
    """Index the documents once, then store an answer to every question. Passes ``settings`` to ``QuestionAnswerer``."""
    index = index or DocumentIndex(lake.spark, lake.path("index"))
    index.build(documents)
    return store_answers(QuestionAnswerer.over(index, **settings), questions, lake)
