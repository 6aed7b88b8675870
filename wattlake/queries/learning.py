"""Queries that train models on readings and the vector store, and evaluate them on held-out data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.vectors import cosine, is_valid_nonzero_vector
from wattlake.models import load
from wattlake.models.encoders import LearnedEncoder
from wattlake.models.reranker import train_scorer
from wattlake.queries.consumption import clean_readings
from wattlake.queries.lakehouse import DEFAULT_CUTOFF
from wattlake.sources.datasets import read_dataset
from wattlake.sources.scratch import new_scratch_path


def forecast_building_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual consumption per building for the week starting at the cutoff."""
    return load.forecast_buildings(clean_readings(spark, data_dir), cutoff.date())


def consumption_anomalies(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Flag anomalies in readings at or after the cutoff, using each meter's historical time-of-week baseline."""
    readings = clean_readings(spark, data_dir)
    is_history = F.col("reading_ts") < cutoff
    return load.flag_anomalies(
        readings.filter(~is_history),
        load.fit_consumption_baseline(readings.filter(is_history)),
    )


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters by their daily load profile."""
    return load.cluster_load_profiles(clean_readings(spark, data_dir))


def train_reranker(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a scorer on human relevance labels, and score each labeled pair with its question held out."""
    scorer, held_out_scores = train_scorer(
        read_dataset(spark, data_dir, "relevance_labels"),
        read_dataset(spark, data_dir, "user_questions"),
        read_dataset(spark, data_dir, "stored_chunks", spread=True),
    )
    scorer.save(spark, model_path or f"{new_scratch_path(spark, 'model')}/scorer.json")
    return held_out_scores


def train_text_encoder(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save an encoder on the vector store, and compare its question embeddings with the stored ones."""
    path = model_path or f"{new_scratch_path(spark, 'model')}/encoder.npz"
    LearnedEncoder.fit(
        read_dataset(spark, data_dir, "stored_chunks", spread=True)
    ).save(spark, path)
    encoder = LearnedEncoder.load(spark, path)
    questions = read_dataset(spark, data_dir, "user_questions").filter(
        F.col("question").isNotNull()
    )
    has_stored_embedding = is_valid_nonzero_vector(F.col("embedding"))
    return questions.withColumn("learned_embedding", encoder(F.col("question"))).select(
        "query_id",
        "learned_embedding",
        has_stored_embedding.alias("has_stored"),
        F.when(
            has_stored_embedding, cosine(F.col("learned_embedding"), F.col("embedding"))
        ).alias("cosine"),
    )
