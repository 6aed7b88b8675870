from random import Random

import pytest
from pyspark.sql import functions as F

from tests import odd_rows
from tests.support import assert_rows_equal, frame, collect_tuples
from wattlake.functions.text import tokens
from wattlake.operators import answers, bm25, dense, fusion, rerank
from wattlake.operators.postings import KeywordIndex
from wattlake.schemas import QUESTION_SCHEMA, RETRIEVER_HIT_SCHEMA, STORED_CHUNK_SCHEMA
from wattlake.session import temporary_settings
from wattlake.sources.scratch import BROADCAST_SETTING


def chunks(spark, texts, vectors=None):
    rows = zip(texts, vectors or [None] * len(texts))
    return frame(
        spark,
        STORED_CHUNK_SCHEMA,
        [(i, "guide", i or None, *row) for i, row in enumerate(rows)],
    )


def questions(spark, texts, vectors=None):
    return frame(
        spark,
        QUESTION_SCHEMA,
        zip(range(len(texts)), texts, vectors or [None] * len(texts)),
    )


def make_hits(spark, *rankings):
    rows = [
        (0, 0, i, rank, hit)
        for i, ranking in enumerate(rankings)
        for rank, hit in enumerate(ranking, start=1)
    ]
    return frame(spark, RETRIEVER_HIT_SCHEMA, rows)


def test_tokenization_matches_python_lower_and_split(spark):
    spaces = "".join(
        f"{chr(code)}A"
        for code in range(0x3100)
        if chr(code).isspace() or code in (0x180E, 0x200B)
    )
    texts = [spaces, " Valve?  VALVE ", "ΟΔΟΣ ΣΟΣ. İIı ẞ Ǆ 𐐀", ""]
    result_df = frame(spark, "text string", zip(texts)).select(
        "text", tokens(F.col("text"))
    )
    assert_rows_equal(result_df, [(text, text.lower().split()) for text in texts])


def test_bm25_worked_example(either):
    texts = [
        "smart meters record usage",
        "Smart grids balance load",
        "smart smart lighting",
        "solar panels",
        "meters?",
    ]
    questions_df = questions(either, ["smart meters", "meters?", "solar solar"])
    hits_df = bm25.search(KeywordIndex.of(chunks(either, texts)), questions_df, 3)
    expected = [
        [(0, 1.123898), (2, 0.338008), (1, 0.202906)],
        [(4, 1.545786), (0, 0.0), (1, 0.0)],
        [(3, 2.521405), (0, 0.0), (1, 0.0)],
    ]
    rows = [
        (query, rank, *hit)
        for query, top_hits in enumerate(expected)
        for rank, hit in enumerate(top_hits, start=1)
    ]
    assert_rows_equal(hits_df.withColumn("score", F.round("score", 6)), rows)


@pytest.mark.parametrize("search", [bm25.search, bm25.search_selectively])
def test_negative_weights_rank_matching_chunks_last(spark, search):
    index = KeywordIndex.of(chunks(spark, ["the"] * 5 + [None]))
    assert_rows_equal(
        search(index, questions(spark, ["the"]), 2).select("hit_rank", "chunk_id"),
        [(1, 5), (2, 0)],
    )


def test_selective_search_matches_exact_search_with_all_terms_and_small_batches(spark):
    rng = Random(1)
    index = KeywordIndex.of(
        chunks(
            spark, [odd_rows.generate_text(rng, rng.randrange(12)) for _ in range(400)]
        )
    )
    questions_df = questions(spark, [odd_rows.generate_text(rng, 4) for _ in range(30)])
    expected = collect_tuples(bm25.search(index, questions_df))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert_rows_equal(
            bm25.search_selectively(index, questions_df, rare_share=1, depth=1),
            expected,
        )


def test_selective_search_reads_common_terms_only_for_candidates(spark, monkeypatch):
    index = KeywordIndex.of(
        chunks(spark, [f"the of and word{i % 100}" for i in range(1000)])
    )
    scans, postings_for = [], bm25._postings_for
    monkeypatch.setattr(
        bm25,
        "_postings_for",
        lambda *args: scans.append(postings_for(*args)) or scans[-1],
    )
    questions_df = questions(spark, ["the word7 and word8"])
    assert_rows_equal(
        bm25.search_selectively(index, questions_df), bm25.search(index, questions_df)
    )
    candidate_scan_count, _, exact_scan_count = (
        postings.count() for postings, _ in scans
    )
    assert (candidate_scan_count, exact_scan_count) == (20, 2020)


def test_duplicate_chunks_do_not_displace_better_hits(either):
    """The duplicates score highest on "valve". Better hits combine it with a common term or have only common terms."""
    texts = (
        ["valve"] * 120
        + ["valve pump"] * 110
        + ["pump pipe"] * 300
        + [f"word{i}" for i in range(2000)]
    )
    index = KeywordIndex.of(chunks(either, texts))
    questions_df = questions(
        either, ["valve pump", "valve pipe pipe pipe", "valve", ""]
    )
    hits_df = bm25.search_selectively(index, questions_df)
    assert_rows_equal(
        hits_df.filter("hit_rank = 1").select("query_id", "chunk_id"),
        enumerate([120, 230, 0, 0]),
    )
    assert_rows_equal(hits_df, bm25.search(index, questions_df))


def test_dense_search_returns_same_hits_above_broadcast_threshold(spark):
    rng = Random(3)
    vectors = [[rng.random(), rng.random()] for _ in range(90)]
    chunks_df = chunks(spark, [""] * 50, vectors[:50])
    questions_df = questions(spark, [""] * 40, vectors[50:])
    expected = collect_tuples(
        dense.find_nearest_chunks(questions_df, chunks_df, size=2)
    )
    with temporary_settings(spark, {BROADCAST_SETTING: "800"}):
        assert_rows_equal(
            dense.find_nearest_chunks(questions_df, chunks_df, size=2), expected
        )


def test_dense_search_distinguishes_close_vectors_with_large_norms(either):
    chunks_df = chunks(
        either, [""] * 4, [[1e7, offset] for offset in (0.03, 0.01, 0.02, 0.01)]
    )
    hits_df = dense.find_nearest_chunks(
        questions(either, [""], [[1e7, 0.0]]), chunks_df, k=3, size=2
    )
    assert_rows_equal(hits_df.select("hit_rank", "chunk_id"), [(1, 1), (2, 3), (3, 2)])


def test_fusion_breaks_ties_by_first_appearance(spark):
    fused_df = fusion.fuse_rankings(make_hits(spark, [7, 3, 9], [2, 3, 5]))
    assert_rows_equal(
        fused_df.select("fused_rank", "chunk_id"), enumerate([3, 7, 2, 9, 5], start=1)
    )


def test_rerank_accepts_custom_scorer(spark):
    length_scorer = rerank.BatchScorer(
        lambda: lambda pairs: [len(chunk) for _, chunk in pairs]
    )
    chunks_df = chunks(spark, [None, "pump", "a long text", "pipe"])
    questions_df = questions(spark, ["pump"])
    reranked_df = rerank.rerank_hits(
        make_hits(spark, [0, 3, 1, 2]), questions_df, chunks_df, length_scorer
    )
    assert_rows_equal(
        reranked_df.select("new_rank", "chunk_id"), enumerate([2, 3, 1, 0], start=1)
    )


def test_placeholders_in_substituted_text_are_not_expanded(spark):
    chunks_df = chunks(spark, ["{question} %s", None])
    questions_df = questions(spark, ["{context} 100%"])
    answers_df = answers.answer_logged_searches(
        make_hits(spark, [9, 0, 1]),
        questions_df,
        chunks_df,
        template="{question}: {context}",
    )
    assert (
        answers_df.first().answer
        == "{context} 100%: [Source 1 | page unknown]\n{question} %s\n\n[Source 2 | page 1]\n"
    )
