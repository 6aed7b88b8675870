import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_preserves_columns,
    make_document_rows,
    documents,
    make_edge_case_texts,
    read_corpus_texts,
    write_corpus,
)
from tests.support import assert_rows_equal, data_dir, get_physical_plan, records
from wattlake.llm import queries
from wattlake.llm.licence_templates import NOTICE_TEMPLATES, LicenceTemplate
from wattlake.llm.licences import scan_licences

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
EDGE_CASE_TEXTS = [
    "CC-BY",
    "cc cc by by cc_by",
    "ALL\nRights...reserved; all rights, all rights reserved",
    "general public licensed general public license",
    "écc by cc byé cc by",
    "by cc rights reserved",
    "cc by " * 20_000,
]


def reference_licence_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        start: label
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_query_finds_all_base_phrase_occurrences(spark, tmp_path, kind):
    texts = (
        [*make_edge_case_texts(), *enumerate(EDGE_CASE_TEXTS, start=20)]
        if kind == "odd"
        else []
    )
    sf_dir = (
        data_dir("sf0.01")
        if kind == "sample"
        else write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    report = queries.licence_report(spark, sf_dir).toArrow()
    assert_rows_equal(
        report.drop_columns(["labels", "score"]),
        [reference_licence_scan(*row) for row in read_corpus_texts(sf_dir)],
    )
    for row in report.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_each_template_matches_its_own_text(spark):
    texts = [
        (doc_id, f"Some words before. {template.text} And after.")
        for doc_id, template in enumerate(NOTICE_TEMPLATES)
    ]
    for row in records(
        scan_licences(documents(spark, texts)).select("doc_id", "notices")
    ):
        assert {
            "start": 3,
            "label": NOTICE_TEMPLATES[row["doc_id"]].label,
            "score": 1.0,
        } in row["notices"]


def test_partial_matches_score_lower_and_require_key_phrases(spark):
    texts = [
        "Apache License 2.0",
        "Licensed under the Apache License, Version 1.1",
        "Er kam mit einer License",
    ]
    notices_df = scan_licences(documents(spark, enumerate(texts))).select(
        "doc_id", F.inline("notices")
    )
    assert_rows_equal(
        notices_df.select("doc_id", "label", F.col("score").between(0.1, 0.6)),
        [(0, "apache-2.0", True)],
    )


def test_custom_templates_preserve_columns_and_avoid_joins(spark):
    input_df = documents(spark, [(1, "Strictly CONFIDENTIAL!")])
    result_df = scan_licences(input_df, [LicenceTemplate("secret", "confidential")])
    assert_rows_equal(
        result_df.select("n_words", F.inline("notices")), [(2, 1, "secret", 1.0)]
    )
    assert_preserves_columns(result_df, input_df, "n_words", "notices")
    assert not re.search("Python|Join|from_json", get_physical_plan(result_df))
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(input_df, [LicenceTemplate("broken", "some words", ("others",))])
