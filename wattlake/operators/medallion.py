"""Medallion layer transformations: bronze (as landed), silver (deduplicated and filtered) and gold (aggregated)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.functions.times import hour_start, micros_to_timestamp, iso_to_micros
from wattlake.operators import rules
from wattlake.operators.ordered import first_per_key
from wattlake.schemas import READING_SCHEMA, READING_COLUMNS, READING_KEY
from wattlake.sources.scratch import MaterializedFrame


def select_reading_columns(df: DataFrame) -> DataFrame:
    """Select the arrival sequence number and the four reading columns."""
    return df.select("seq", *READING_COLUMNS)


def to_bronze(records: DataFrame, timestamp_col: str = "reading_ts") -> DataFrame:
    """Cast records to the fixed reading schema, for loads that should fail fast instead of quarantining bad rows.

    ``timestamp_col`` holds timestamps or ISO 8601 strings. Evaluating the result raises on a null value or an
    unparseable timestamp.
    """
    reading_ts = (
        micros_to_timestamp(iso_to_micros(F.col(timestamp_col)))
        if dict(records.dtypes)[timestamp_col] == "string"
        else F.col(timestamp_col)
    )
    typed = records.withColumn("reading_ts", reading_ts).to(
        StructType.fromDDL(f"seq bigint, {READING_SCHEMA}")
    )
    error_message = F.format_string("reading %d is incomplete", "seq")
    return typed.filter(
        F.assert_true(rules.BRONZE_RULES.passes(), error_message).isNull()
    )


def prefilter(readings: DataFrame) -> DataFrame:
    """Silently drop readings without a meter id or a positive value, for loads that bypass the dead-letter queue."""
    return readings.filter(rules.PREFILTER_RULES.passes())


def _reading_key() -> Column:
    """Return the meter id and timestamp as a struct, for use as a null-safe join key."""
    return F.struct(*READING_KEY).alias("reading_key")


def first_copies(readings: DataFrame) -> DataFrame:
    """Deduplicate by meter id and timestamp, keeping the first row to arrive. Nulls compare equal."""
    return first_per_key(readings, READING_KEY, ["seq"])


def with_stored_seq(incoming: MaterializedFrame, stored: DataFrame) -> DataFrame:
    """Add the ``seq`` of the matching stored reading, if any, as ``stored_seq``. Both inputs must be deduplicated.

    If ``incoming`` is small enough to broadcast, ``stored`` is pruned with a semi join and never shuffled.
    """
    stored_seqs = stored.select(_reading_key(), F.col("seq").alias("stored_seq"))
    if incoming.is_small:
        stored_seqs = stored_seqs.join(
            incoming.for_join(incoming.frame.select(_reading_key())),
            "reading_key",
            "left_semi",
        )
    keyed = incoming.frame.select("*", _reading_key())
    return keyed.join(incoming.for_join(stored_seqs), "reading_key", "left").drop(
        "reading_key"
    )


def deduplicate_with_counts(readings: DataFrame) -> DataFrame:
    """Deduplicate like ``first_copies``, adding the number of input rows per key as ``copies``."""
    return readings.groupBy(*READING_KEY).agg(
        F.min("seq").alias("seq"),
        F.min_by("building", "seq").alias("building"),
        F.min_by("consumption_kwh", "seq").alias("consumption_kwh"),
        F.count("*").alias("copies"),
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Deduplicate, then filter. A reading whose first row is invalid is dropped even if a later duplicate is valid."""
    return first_copies(select_reading_columns(bronze)).filter(
        rules.SILVER_RULES.passes()
    )


def clean_readings(bronze: DataFrame) -> DataFrame:
    """Return the silver readings suitable for analysis: non-null identifiers and timestamp, and a finite value."""
    return first_copies(select_reading_columns(bronze)).filter(
        rules.ANALYSIS_RULES.passes()
    )


def to_gold(
    silver: DataFrame, by: Sequence[str | Column] = ("building",), *more: Column
) -> DataFrame:
    """Compute the count, mean, sum, maximum and minimum of consumption per group (per building by default)."""
    return silver.groupBy(*by).agg(
        F.count("meter_id").alias("total_readings"),
        F.avg("consumption_kwh").alias("average_consumption"),
        F.sum("consumption_kwh").alias("total_consumption"),
        F.max("consumption_kwh").alias("max_consumption"),
        F.min("consumption_kwh").alias("min_consumption"),
        *more,
    )


def combine_gold(
    parts: DataFrame, by: Sequence[str] = ("building",), *more: Column
) -> DataFrame:
    """Merge partial gold aggregates computed over disjoint sets of silver readings."""
    return parts.groupBy(*by).agg(
        F.sum("total_readings").alias("total_readings"),
        F.try_divide(F.sum("total_consumption"), F.sum("total_readings")).alias(
            "average_consumption"
        ),
        F.sum("total_consumption").alias("total_consumption"),
        F.max("max_consumption").alias("max_consumption"),
        F.min("min_consumption").alias("min_consumption"),
        *more,
    )


def to_hourly(silver: DataFrame) -> DataFrame:
    """Compute the reading count and the total and maximum consumption per building and clock hour."""
    return silver.groupBy(
        "building", hour_start(F.col("reading_ts")).alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        F.sum("consumption_kwh").alias("total_kwh"),
        F.max("consumption_kwh").alias("max_kwh"),
    )


def combine_hourly(parts: DataFrame) -> DataFrame:
    """Merge partial hourly aggregates computed over disjoint sets of readings."""
    return parts.groupBy("building", "hour_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("total_kwh").alias("total_kwh"),
        F.max("max_kwh").alias("max_kwh"),
    )
