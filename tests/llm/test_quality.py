import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_preserves_columns,
    make_document_rows,
    documents,
    make_edge_case_texts,
    generate_text,
    read_corpus_texts,
    write_corpus,
)
from tests.support import assert_rows_equal, data_dir, get_physical_plan, collect_tuples
from wattlake.llm import corpus, queries
from wattlake.llm.quality import LikelihoodRatio, QualityRules

EDGE_CASE_TEXTS = [
    generate_text(1, 49),
    generate_text(1, 50),
    f"{generate_text(2, 25)} {generate_text(3, 50)} {generate_text(2, 25)}",
    f"{generate_text(2, 25)} {generate_text(3, 49)} {generate_text(2, 25)}",
    "a a a a",
    "a bc d ab c d",
    "x\n \nx\n \nx\r\n\n#*$%&|<>!",
    "again and " * 30_000,
]


def reference_quality_metrics(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_query_metrics_match_reference(spark, tmp_path, kind):
    texts = (
        [*make_edge_case_texts(), *enumerate(EDGE_CASE_TEXTS, start=20)]
        if kind == "odd"
        else []
    )
    folder = (
        data_dir("sf0.01")
        if kind == "sample"
        else write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    result = queries.quality_verdicts(spark, folder).toArrow()
    assert_rows_equal(
        result.drop_columns(["kept", "score"]),
        [reference_quality_metrics(*row) for row in read_corpus_texts(folder)],
    )
    for base_failed, kept, score in collect_tuples(
        result.select(["base_failed", "kept", "score"])
    ):
        assert kept == (not base_failed and score >= QualityRules.min_score)
        assert kind == "sample" or score == 0


def test_likelihood_ratio_matches_hand_computed_scores(spark):
    raw_df = documents(spark, [(1, "good"), (2, "spam"), (3, "spam"), (4, "spam")])
    model = LikelihoodRatio.fit(
        raw_df.selectExpr("text", "true AS raw", "doc_id = 1 AS trusted"), prior=1.0
    )
    scores_df = documents(spark, [(1, "good"), (2, "spam"), (3, "unseen")]).select(
        "doc_id", model.score(F.col("text"))
    )
    assert_rows_equal(
        scores_df,
        [
            (1, round(math.log(2 / 1.25), 3)),
            (2, round(math.log(1 / 1.75), 3)),
            (3, 0.0),
        ],
    )


def test_classifies_held_out_documents_correctly(spark):
    docs, labels = (
        corpus.read_table(spark, data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored_df = corpus.build_quality_rules(docs, labels.filter("doc_id % 2 = 0")).judge(
        docs
    )
    held_out_df = scored_df.filter("n_words >= 50").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rate_by_label = dict(
        collect_tuples(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.05


def test_scoring_and_filtering_preserve_columns_and_tokenize_once(spark):
    source_df = documents(spark, [(1, generate_text(1, 60)), (2, "short")])
    rules = QualityRules(LikelihoodRatio((0,)))
    assert_preserves_columns(
        rules.judge(source_df), source_df, "n_words", "kept", "score"
    )
    assert_rows_equal(rules.keep(source_df), source_df.filter("doc_id = 1"))
    plan = get_physical_plan(rules.keep(source_df))
    # Evaluating the rules once takes two sorts: all n-grams by hash, then the duplicate candidates by their words.
    assert plan.count("sort_array") == 2 and plan.count("Punct") == 1
    assert not re.search("Python|Join|from_json", plan)
