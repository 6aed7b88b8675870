import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_document_rows,
    documents,
    make_edge_case_texts,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, records, collect_tuples
from wattlake.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MAX_INT64 = 2**63 - 1
EDGE_CASE_IDS = [doc_id for doc_id, _ in make_edge_case_texts()]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a synthetic corpus with edge-case labels, a document to trigger each stage and several that pass through."""
    footer = "Subscribe to our made-up newsletter"
    single_line = generate_text(1, 300, words_per_line=300)
    texts = {
        1: single_line,
        2: single_line.replace(" ", " inserted ", 1),
        3: f"{generate_text(3, 90)}\n{footer}",
        4: f"{generate_text(4, 90)}\n{footer}!",
        5: f"{generate_text(3, 90)}\n{footer}",
        6: "too short",
        7: generate_text(7, 400).replace(" ", " $$$ "),
        8: generate_text(8, 90),
    }
    labels = [(1, 1, 0), (1, 1, 0), (3, 1, None), (7, 0, 0), (8, None, 0), (None, 1, 0)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_document_rows(texts.items()),
        labels=labels,
    )


def test_each_stage_consumes_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, folder)).frame
        assert (
            result.dtypes == docs.dtypes
            and result.filter("n_chars != length(text)").isEmpty()
        )
        docs, texts_by_stage[name] = result, sorted(
            collect_tuples(result.select("doc_id", "text"))
        )
    ids_by_stage = {
        name: [doc_id for doc_id, _ in rows] for name, rows in texts_by_stage.items()
    }
    assert ids_by_stage["quality_rules"] == [1, 2, 3, 4, 5, 8]
    assert (
        ids_by_stage["line_dedup"] == [1, 2, 3, 4, 8]
        and (4, generate_text(4, 90)) in texts_by_stage["line_dedup"]
    )
    assert ids_by_stage["near_dedup"] == [1, 3, 4, 8]
    assert (
        set(texts_by_stage["source_mix"]) <= set(texts_by_stage["near_dedup"])
        and max(Counter(ids_by_stage["source_mix"]).values()) == 2
    )

    encoded_df = corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256")
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, text in texts_by_stage["source_mix"]
        ],
    )


def test_exact_duplicate_with_short_lines_is_fully_removed(spark, folder):
    text = f"Home\n{generate_text(1, 90)}\n\nThe end."
    result = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, [(1, text), (2, text)]), folder
    )
    assert_rows_equal(result.select("doc_id", "text"), [(1, text)])


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.keep_good_documents, [7, 7, 8, 8, -9, None, None, 10]),
        (
            corpus_pipeline.remove_repeated_lines,
            [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, -9, None, None, 10, MAX_INT64],
        ),
        (
            corpus_pipeline.remove_near_copies,
            [1, 2, 3, 4, 6, 7, 8, -9, None, None, 10, MAX_INT64],
        ),
        (corpus_pipeline.encode_tokens, EDGE_CASE_IDS),
    ],
    ids=["quality", "lines", "near", "tokens"],
)
def test_stages_handle_edge_case_rows(spark, folder, stage, expected):
    result = stage(spark, documents(spark, make_edge_case_texts()), folder)
    assert stage is corpus_pipeline.encode_tokens or result.columns == DOCUMENT_COLUMNS
    assert_rows_equal(result.toArrow().select(["doc_id"]), zip(expected))


def test_source_mix_samples_edge_case_rows_at_most_twice(spark, folder):
    mixed_rows = records(
        corpus_pipeline.mix_sources(
            spark, documents(spark, make_edge_case_texts()), folder
        )
    )
    assert mixed_rows and Counter(tuple(row.values()) for row in mixed_rows) <= Counter(
        2 * make_document_rows(make_edge_case_texts())
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(tmp_path)), [])
