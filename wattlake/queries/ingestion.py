"""Queries that parse the raw feed and topic into typed readings and report ingestion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import intake, medallion, validation
from wattlake.plans import ingest
from wattlake.plans.lake import Lake
from wattlake.schemas import READING_COLUMNS
from wattlake.sources.datasets import read_dataset


def _read_validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(
        read_dataset(spark, data_dir, "reading_feed", spread=True)
    )


def _build_ingested_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.in_scratch(spark)
    ingest.ingest(
        read_dataset(spark, data_dir, "reading_feed", spread=True),
        lake.messages,
        lake.dead_letters,
    )
    return lake


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record with its coerced values and validation errors."""
    return _read_validated_feed(spark, data_dir).select(
        "seq", *READING_COLUMNS, "errors"
    )


def ingest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid records as keyed messages, dead-letter the rest, and return both outputs combined."""
    lake = _build_ingested_lake(spark, data_dir)
    return ingest.combine_routed_records(lake.messages.read(), lake.dead_letters.read())


def consume_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic and decode every message."""
    return ingest.consume(
        read_dataset(spark, data_dir, "reading_messages", spread=True)
    )


def first_messages(
    spark: SparkSession, data_dir: str, max_messages: int | None = 4
) -> DataFrame:
    """Return the first ``max_messages`` messages in the topic."""
    return intake.take_first_messages(
        read_dataset(spark, data_dir, "reading_messages"), max_messages
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and consumed records per day."""
    return intake.compute_daily_counts(
        _read_validated_feed(spark, data_dir),
        read_dataset(spark, data_dir, "reading_messages"),
    )


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead-lettered records by day and error code."""
    return intake.count_reject_reasons(_read_validated_feed(spark, data_dir))


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, then recover dead-letter records that are missing only a building."""
    return ingest.replay_dead_letters(_build_ingested_lake(spark, data_dir))


def prefilter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed readings that have a meter ID and positive consumption."""
    return medallion.select_reading_columns(
        medallion.prefilter(read_dataset(spark, data_dir, "meter_readings"))
    )


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation results across the data contract, bronze, silver and quality gate rule sets."""
    return intake.compare_rule_sets(read_dataset(spark, data_dir, "meter_readings"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delay distribution of readings and resends, for choosing a streaming watermark."""
    return intake.compute_delay_profile(read_dataset(spark, data_dir, "meter_readings"))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings resent with different values, where deduplication must choose between versions."""
    return intake.find_conflicting_duplicates(
        read_dataset(spark, data_dir, "meter_readings")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily landed row counts with silver, counting dropped rows by reason."""
    return intake.reconcile_layers(read_dataset(spark, data_dir, "meter_readings"))
