"""Keyword search with Okapi BM25 (Robertson and Zaragoza, 2009).

Only the postings of the query terms are read. Nearly every chunk shares a common word with nearly every question, so
a join on terms would approach a cross join. Instead, the postings are grouped by chunk once for all questions, and
each task scores its own chunks and emits only the top hits for each question.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import tokens
from wattlake.operators.blocks import (
    SCORE_DECIMALS,
    Kernel,
    Matches,
    quantize_scores,
    brute_force_search,
)
from wattlake.operators.frames import union_all
from wattlake.operators.ordered import first_per_key, top_k
from wattlake.operators.postings import CORPUS_TERM, KeywordIndex
from wattlake.operators.skew import detect_skew, lookup_join, salted_join
from wattlake.sources.scratch import (
    MaterializedFrame,
    FrameLike,
    materialize_bounded,
    materialize,
)

_TIE_WIDTH = 10.0**-SCORE_DECIMALS

# Upper bound on the growth in bytes when text is exploded to one row per token, even for single-character tokens.
_TOKEN_GROWTH = 16
_MAX_LISTED_TERMS = 10_000


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: ``k1`` controls term frequency saturation and ``b`` controls chunk length normalization."""

    k1: float = 1.5
    b: float = 0.75

    def saturation[T: (np.ndarray, Column)](self, tf: T, relative_length: T) -> T:
        """Return the term frequency component of the score, before IDF weighting."""
        return (
            tf
            * (self.k1 + 1)
            / (tf + self.k1 * (1 - self.b + self.b * relative_length))
        )


class _TermPostings(NamedTuple):
    """A query term's postings within a block: ascending chunk indices and the term's score contribution to each."""

    holders: np.ndarray
    points: np.ndarray


_HitSelector = Callable[..., tuple[np.ndarray, np.ndarray]]
"""Takes a question's term postings, the chunks and its ``passed`` column values; returns chunk indices and scores."""


def search(
    index: KeywordIndex,
    questions: FrameLike,
    k: int = 5,
    bm25: Bm25Params = Bm25Params(),
) -> DataFrame:
    """Return the top ``k`` chunks for each non-null question. All chunks are ranked, including those scoring 0."""
    return search_grid(index, questions, [bm25], k).drop("setting")


def search_grid(
    index: KeywordIndex,
    questions: FrameLike,
    param_grid: Sequence[Bm25Params],
    k: int = 5,
) -> DataFrame:
    """Run ``search`` for several parameter sets in one index scan. ``setting`` is the position in ``param_grid``."""
    return _search(index, _weight_query_terms(index, questions), param_grid, k)


def search_documents(
    index: KeywordIndex,
    questions: FrameLike,
    k: int = 5,
    bm25: Bm25Params = Bm25Params(),
) -> DataFrame:
    """Return the top ``k`` documents for each question, each with its highest-scoring chunk.

    Only chunks that share a token with the question are ranked. Chunk ids must be structs that start with ``doc_id``.
    """

    def rank_documents(matches: DataFrame) -> DataFrame:
        return _rank_hits(
            first_per_key(matches, ["query_id", "chunk_id.doc_id"], _score_order()),
            ["query_id"],
            k,
        )

    return _scan(
        index,
        _weight_query_terms(index, questions),
        [bm25],
        partial(_select_top_documents, k=k),
        rank_documents,
        fillers=0,
    )


def search_selectively(
    index: KeywordIndex,
    questions: FrameLike,
    k: int = 5,
    bm25: Bm25Params = Bm25Params(),
    rare_share: float = 0.1,
    depth: int = 20,
) -> DataFrame:
    """Return the same hits as ``search``, pruning chunks that common terms could not lift into the top ``k``.

    Candidates are retrieved by a question's rare terms: those in at most ``rare_share`` of the chunks, or else its
    rarest. The postings of its other terms are used only to rescore candidates. The top ``depth * k`` candidates set a
    score threshold, and every chunk that could still reach it also becomes a candidate. If common terms alone could
    reach it, the question falls back to a full search. ``rare_share`` and ``depth`` affect cost, but not the results.
    """
    queries = _weight_query_terms(index, questions)
    max_doc_freq = F.greatest(rare_share * F.col("n_chunks"), F.array_min("uses.df"))
    split_term_columns = {
        "uses": F.filter("uses", lambda entry: entry.df <= max_doc_freq),
        "common": F.filter(
            "uses",
            lambda entry: (entry.df > max_doc_freq) & (entry.term != CORPUS_TERM),
        ),
    }
    rare_term_queries = queries.derive(queries.frame.withColumns(split_term_columns))
    candidates = materialize(_search(index, rare_term_queries, [bm25], depth * k))
    hits = materialize(_rescore_candidates(index, queries, candidates, bm25, k)).frame

    unresolved = materialize(
        _find_unresolved_questions(
            rare_term_queries.frame, candidates.frame, hits, bm25, k, depth
        )
    )
    results = [hits.join(unresolved.for_join(), "query_id", "left_anti")]
    prunable, unprunable = (
        unresolved.derive(unresolved.frame.filter(condition))
        for condition in ("needed > 0", "needed <= 0")
    )
    if not prunable.frame.isEmpty():
        expanded_candidates = _scan(
            index,
            prunable,
            [bm25],
            _select_above_threshold,
            lambda matches: matches,
            fillers=0,
            passed=["needed"],
        )
        results.append(
            _rescore_candidates(
                index,
                queries,
                materialize(expanded_candidates, "query_id", "chunk_id"),
                bm25,
                k,
            )
        )
    if not unprunable.frame.isEmpty():
        fallback_queries = queries.derive(
            queries.frame.join(unprunable.for_join(), "query_id", "left_semi")
        )
        results.append(_search(index, fallback_queries, [bm25], k).drop("setting"))
    return union_all(results)


def _find_unresolved_questions(
    asked: DataFrame,
    candidates: DataFrame,
    hits: DataFrame,
    bm25: Bm25Params,
    k: int,
    depth: int,
) -> DataFrame:
    """Return the questions that may have a hit outside their candidates, with the rare-term score ``needed`` for one.

    A term contributes at most ``k1 + 1`` times its weight. Candidates and hits are both ranked by rounded scores, so
    each needs a rounding margin. For a question without ``common`` terms, the candidate ranking is already final.
    """
    last_candidate = candidates.filter(F.col("hit_rank") == depth * k).select(
        "query_id", F.col("score").alias("last")
    )
    last_hit = hits.filter(F.col("hit_rank") == k).select("query_id", "score")
    common_idf_sum = F.aggregate(
        "common", F.lit(0.0), lambda acc, entry: acc + F.greatest(entry.idf, F.lit(0.0))
    )
    threshold = F.col("score") - (bm25.k1 + 1) * common_idf_sum - 2 * _TIE_WIDTH
    with_cutoffs = (
        asked.filter(F.size("common") > 0)
        .join(last_candidate, "query_id")
        .join(last_hit, "query_id")
    )
    return with_cutoffs.filter(F.col("last") >= threshold).select(
        "query_id", "uses", "avg_length", threshold.alias("needed")
    )


def _rescore_candidates(
    index: KeywordIndex,
    asked: MaterializedFrame,
    candidates: MaterializedFrame,
    bm25: Bm25Params,
    k: int,
) -> DataFrame:
    """Rescore the candidates using all query terms and return the top ``k`` for each question."""
    candidate_ids = candidates.derive(candidates.frame.select("chunk_id").distinct())
    postings = lookup_join(
        _postings_for(index, asked)[0], candidate_ids, ["chunk_id"], "left_semi"
    )
    candidate_terms = lookup_join(candidates, asked, ["query_id"]).select(
        "query_id", "chunk_id", "avg_length", F.inline("uses")
    )
    term_score = F.col("idf") * bm25.saturation(
        F.col("tf"), F.try_divide("chunk_length", "avg_length")
    )
    by_candidate = candidate_terms.join(postings, ["chunk_id", "term"], "left").groupBy(
        "query_id", "chunk_id"
    )
    return _rank_hits(
        by_candidate.agg(F.coalesce(F.sum(term_score), F.lit(0.0)).alias("score")),
        ["query_id"],
        k,
    )


def _score_order() -> list:
    return [F.round("score", SCORE_DECIMALS).desc(), "chunk_id"]


def _rank_hits(scored: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    return top_k(scored, keys, _score_order(), k, "hit_rank").select(
        *keys, "hit_rank", "chunk_id", "score"
    )


def _weight_query_terms(index: KeywordIndex, questions: FrameLike) -> MaterializedFrame:
    """Return one row per non-null question, with its in-vocabulary tokens and their IDF weights."""
    # Append the corpus term to every question so that even blank questions survive the join.
    term = F.explode_outer(
        F.array_append(tokens(F.col("question")), CORPUS_TERM)
    ).alias("term")
    queries = materialize(questions, "query_id", "question")
    query_terms = queries.derive(
        queries.frame.dropna(subset="question").select("query_id", term), _TOKEN_GROWTH
    )
    if query_terms.is_small:
        matched_terms = index.weights.join(query_terms.for_join(), "term")
    else:
        matched_terms = salted_join(
            query_terms, index.weights, detect_skew(query_terms, ["term"])
        )
    term_weights = F.sort_array(F.collect_list(F.struct("term", "idf", "df"))).alias(
        "uses"
    )
    return materialize_bounded(
        matched_terms.groupBy("query_id", "n_chunks", "avg_length").agg(term_weights),
        queries.rows,
        2 * query_terms.bytes,
    )


def _postings_for(
    index: KeywordIndex, asked: MaterializedFrame
) -> tuple[DataFrame, bool]:
    """Return the postings of the query terms, and whether any of those terms has a negative IDF.

    A short term list is applied as a filter that can be pushed down to the scan.
    """
    terms = (
        asked.frame.select(F.inline("uses"))
        .filter(F.col("term") != CORPUS_TERM)
        .select("term", "idf")
    )
    if (
        asked.is_small
        and len(idf_by_term := dict(terms.collect())) <= _MAX_LISTED_TERMS
    ):
        return (
            index.postings.filter(F.col("term").isin(sorted(idf_by_term))),
            min(idf_by_term.values(), default=0) < 0,
        )
    distinct_terms = materialize(terms.distinct())
    return (
        lookup_join(index.postings, distinct_terms, ["term"], "left_semi"),
        not distinct_terms.frame.filter("idf < 0").isEmpty(),
    )


def _search(
    index: KeywordIndex,
    asked: MaterializedFrame,
    param_grid: Sequence[Bm25Params],
    k: int,
) -> DataFrame:
    rank = partial(_rank_hits, keys=["setting", "query_id"], k=k)
    return _scan(
        index, asked, param_grid, partial(_select_top_chunks, k=k), rank, fillers=k
    )


def _scan(
    index: KeywordIndex,
    asked: MaterializedFrame,
    param_grid: Sequence[Bm25Params],
    select_hits: _HitSelector,
    rank: Callable[[DataFrame], DataFrame],
    fillers: int,
    passed: Sequence[str] = (),
) -> DataFrame:
    """Score chunks against the weighted queries in ``asked`` and rank the selected hits.

    Of the chunks with no query term, only the first ``fillers`` can affect the result, unless an IDF is negative.
    """
    postings, has_negative_weight = _postings_for(index, asked)
    if fillers:
        all_chunks = index.chunks.drop("content")
        postings = union_all(
            [
                postings,
                (
                    all_chunks
                    if has_negative_weight
                    else all_chunks.orderBy("chunk_id").limit(fillers)
                ),
            ]
        )
    chunks = postings.groupBy(F.col("chunk_id").alias("id"), "chunk_length").agg(
        F.collect_list("term").alias("terms"), F.collect_list("tf").alias("tfs")
    )
    query_grid = asked.frame.withColumn(
        "setting", F.explode(F.sequence(F.lit(0), F.lit(len(param_grid) - 1)))
    )
    queries = query_grid.select(
        F.struct("setting", "query_id").alias("id"),
        "setting",
        "uses",
        "avg_length",
        *passed,
    )
    return brute_force_search(
        asked.derive(queries, growth=len(param_grid)),
        chunks,
        _scoring_kernel(param_grid, select_hits, passed),
        lambda matches: rank(
            matches.select("query.*", F.col("item").alias("chunk_id"), "score")
        ),
    )


def _scoring_kernel(
    param_grid: Sequence[Bm25Params], select_hits: _HitSelector, passed: Sequence[str]
) -> Kernel:
    def score_block(queries: pa.Table, chunks: pa.Table) -> Matches:
        query_terms = pc.unique(
            pc.struct_field(pc.list_flatten(queries["uses"]), "term")
        )
        spans, chunk_indices, tfs = _build_block_postings(chunks, query_terms)
        relative_length = chunks["chunk_length"].to_numpy()[chunk_indices] / (
            queries["avg_length"][0].as_py() or 1
        )
        saturated_tfs = [bm25.saturation(tfs, relative_length) for bm25 in param_grid]

        matches = []
        for query_idx, query in enumerate(
            queries.select(["setting", "uses", *passed]).to_pylist()
        ):
            matched_terms = [
                (spans[entry["term"]], entry["idf"])
                for entry in query["uses"]
                if entry["term"] in spans
            ]
            terms = [
                _TermPostings(
                    chunk_indices[span], idf * saturated_tfs[query["setting"]][span]
                )
                for span, idf in matched_terms
            ]
            hit_indices, scores = select_hits(
                terms, chunks, *(query[name] for name in passed)
            )
            matches.append((np.full(len(hit_indices), query_idx), hit_indices, scores))
        return tuple(np.concatenate(column) for column in zip(*matches))

    return score_block


def _build_block_postings(
    chunks: pa.Table, query_terms: pa.Array
) -> tuple[dict[str, slice], np.ndarray, np.ndarray]:
    """Group a block's postings by query term, returning each term's slice, the chunk indices and term frequencies."""
    terms = chunks["terms"].combine_chunks()
    term_ids = pc.index_in(terms.flatten(), query_terms).fill_null(-1).to_numpy()
    posting_indices = np.flatnonzero(term_ids >= 0)
    posting_indices = posting_indices[
        np.argsort(term_ids[posting_indices], kind="stable")
    ]
    unique_term_ids, offsets, counts = np.unique(
        term_ids[posting_indices], return_index=True, return_counts=True
    )
    spans = dict(
        zip(
            query_terms.take(unique_term_ids).to_pylist(),
            map(slice, offsets, offsets + counts),
        )
    )
    return (
        spans,
        pc.list_parent_indices(terms).to_numpy()[posting_indices],
        pc.list_flatten(chunks["tfs"]).to_numpy()[posting_indices],
    )


def _accumulate_scores(terms: list[_TermPostings], size: int) -> np.ndarray:
    scores = np.zeros(size)
    for term in terms:
        scores[term.holders] += term.points
    return scores


def _kth_highest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    candidates = np.flatnonzero(scores >= _kth_highest(scores, k) - _TIE_WIDTH)
    return candidates[
        np.argsort(-quantize_scores(scores[candidates]), kind="stable")[:k]
    ]


def _select_top_chunks(
    terms: list[_TermPostings], chunks: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = _accumulate_scores(terms, chunks.num_rows)
    hit_indices = _top_k_indices(scores, k)
    return hit_indices, scores[hit_indices]


def _select_above_threshold(
    terms: list[_TermPostings], chunks: pa.Table, needed: float
) -> tuple[np.ndarray, np.ndarray]:
    scores = _accumulate_scores(terms, chunks.num_rows)
    hit_indices = np.flatnonzero(scores >= needed)
    return hit_indices, scores[hit_indices]


def _matching_chunk_indices(terms: Sequence[_TermPostings], size: int) -> np.ndarray:
    has_match = np.zeros(size, dtype=bool)
    for term in terms:
        has_match[term.holders] = True
    return np.flatnonzero(has_match)


def _select_top_documents(
    terms: list[_TermPostings], chunks: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = _accumulate_scores(terms, chunks.num_rows)
    candidates = _matching_chunk_indices(terms, chunks.num_rows)
    ranked = candidates[np.argsort(-quantize_scores(scores[candidates]), kind="stable")]
    _, first_per_document = np.unique(
        pc.struct_field(chunks["id"], "doc_id").to_numpy()[ranked], return_index=True
    )
    hit_indices = ranked[np.sort(first_per_document)[:k]]
    return hit_indices, scores[hit_indices]
