"""Turn raw documents into training tokens: quality filtering, line and near-duplicate removal, source mixing, encoding.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last return the columns of ``documents`` and ignore any others. Empty input produces empty output. For further
details on nulls, long texts, ties and duplicate rows, see the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import corpus
from wattlake.llm.columns import WORD_PATTERN
from wattlake.llm.line_dedup import dedup_lines
from wattlake.llm.near_dedup import drop_near_duplicates
from wattlake.sources.scratch import materialize

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. The labels table identifies trusted text."""
    rules = corpus.build_quality_rules(docs, corpus.read_table(spark, sf_dir, "labels"))
    return rules.keep(docs.select(*_COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines. Modified documents get a new ``n_chars``, or are dropped if left blank."""
    is_unchanged = F.col("n_removed") == 0
    deduped_df = dedup_lines(docs.select(*_COLUMNS)).filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return deduped_df.withColumn("n_chars", n_chars).select(*_COLUMNS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows without words are always kept."""
    return drop_near_duplicates(docs.select(*_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix. Rows without words are never sampled."""
    return corpus.plan_standard_mix(docs.select(*_COLUMNS)).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text. A null text yields no tokens."""
    return corpus.tokenize_with_digests(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet on shared storage."""
    docs = corpus.read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir)).frame
    return final_stage(spark, docs, sf_dir)
