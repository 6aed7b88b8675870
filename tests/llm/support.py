"""Synthetic documents and assertion helpers for testing the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, assert_rows_equal, frame, collect_tuples
from wattlake.llm.corpus import TABLES

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *"row document place line key hash content node size weight removed found wanted passes col".split(),
    *"n_words kept score host path best layout turns paths findings notices n_removed".split(),
    "with.dot",
)


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) pairs covering nulls, empty and very long texts, ties, duplicate rows and a duplicate id."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n\x0b\x0c"),
        (4, "One"),
        (5, "ONE"),
        (6, "É é İ K 倉庫 😀\x00 <|endoftext|> end\r\n"),
        (7, generate_text(1, 80)),
        (7, generate_text(1, 80)),
        (8, generate_text(2, 80)),
        (8, generate_text(3, 80)),
        (-9, generate_text(3, 80).upper()),
        (None, generate_text(2, 80)),
        (None, generate_text(4, 80)),
        (None, None),
        (10, generate_text(5, 40_000)),
        (2**63 - 1, "x" * 70_000),
    ]


def make_document_rows(texts: Iterable[tuple]) -> list[tuple]:
    sources = ("web", None, "books")
    return [
        (doc_id, text, None, sources[len(text or "") % 3], text and len(text) or None)
        for doc_id, text in texts
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS),
        F.create_map(F.lit(1), F.lit(2)),
    )


def documents(spark: SparkSession, texts: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns whose names conflict with the operators' own."""
    return add_conflicting_columns(
        frame(spark, TABLES["documents"], make_document_rows(texts)).repartition(
            3, "n_chars"
        )
    )


def assert_preserves_columns(
    result_df: DataFrame, input_df: DataFrame, *overwritten: str
) -> None:
    assert result_df.columns[: len(input_df.columns)] == input_df.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    first_row = result_df.first()
    assert all(
        first_row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )


def write_corpus(corpus_dir, **rows_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables to a directory as Parquet. Tables with no rows provided are written empty."""
    os.makedirs(corpus_dir, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            f"{corpus_dir}/{name}.parquet",
        )
    return str(corpus_dir)


def read_corpus_texts(corpus_dir: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    )


def assert_matches_sql(actual: DataFrame, corpus_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{corpus_dir}/{name}.parquet"))
        expected = pa.table(connection.sql(sql))
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_tuples(expected))
