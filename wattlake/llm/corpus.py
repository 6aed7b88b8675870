"""Corpus table schemas, readers, and default settings for the built-in pipelines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.errors import MissingInputError
from wattlake.llm.bpe import BytePairEncoder
from wattlake.llm.mixing import MixPlan, plan_mix
from wattlake.llm.quality import LikelihoodRatio, QualityRules
from wattlake.operators.skew import lookup_join
from wattlake.sources.datasets import read_input

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read one of the ``TABLES`` from ``<data_dir>/<name>.parquet``."""
    return read_input(spark, f"{data_dir}/{name}.parquet", TABLES[name], spread=spread)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across all cores even if it is small."""
    return read_table(spark, data_dir, "documents", spread=True)


def build_quality_rules(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Fit quality rules, using documents labeled high quality and not labeled toxic as the trusted set."""
    trusted_ids_df = (
        labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    raw_df = docs.select("doc_id", "text", F.lit(True).alias("raw"))
    flagged_df = lookup_join(
        raw_df, trusted_ids_df.withColumn("trusted", F.lit(True)), ["doc_id"], "left"
    )
    return QualityRules(LikelihoodRatio.fit(flagged_df))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a budget of 1.5x the corpus, source weights cycling through 3, 1, 2, and at most two epochs."""
    return plan_mix(docs, (3, 1, 2), budget=1.5, max_epochs=2)


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's ``n_tokens``, SHA-256 digests of its token ids and decoded text, and ``token_ids``.

    ``TOKENIZER_FILE`` is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    encoded_df = BytePairEncoder(
        docs.sparkSession, f"{directory}/{TOKENIZER_FILE}"
    ).encode(docs, round_trip=True)
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
