"""Meter activity monitoring: mergeable daily summaries and the latest reading per meter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.times import HOUR, micros_between, utc_date
from wattlake.sources.scratch import materialize

# 2 ** 15 registers give a standard error of about 0.6%.
_SKETCH_PRECISION = 15


def _filter_identified_readings(raw_readings: DataFrame) -> DataFrame:
    return raw_readings.filter(
        (F.col("meter_id") != "") & F.col("reading_ts").isNotNull()
    )


def daily_summaries(raw_readings: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of distinct meters and readings for each ingestion day."""
    return (
        _filter_identified_readings(raw_readings)
        .groupBy(utc_date(F.col("ingested_at")).alias("arrival_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("meter_id"), _SKETCH_PRECISION).alias(
                "meter_sketch"
            ),
            F.hll_sketch_agg(
                F.xxhash64("meter_id", "reading_ts"), _SKETCH_PRECISION
            ).alias("reading_sketch"),
        )
    )


def estimate_active_meters(
    summaries: DataFrame, periods: Sequence[str] = ("day", "week")
) -> DataFrame:
    """Estimate distinct meters and readings per day, week, month, quarter or year by merging the daily sketches."""
    day = F.col("arrival_day")
    period_starts = [
        F.struct(
            F.lit(kind).alias("period_kind"),
            (day if kind == "day" else F.trunc(day, kind)).alias("period_start"),
        )
        for kind in periods
    ]
    return (
        summaries.select("*", F.inline(F.array(*period_starts)))
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("meter_sketch")).alias("meters"),
            F.hll_sketch_estimate(F.hll_union_agg("reading_sketch")).alias("readings"),
        )
    )


def get_latest_readings(raw_readings: DataFrame) -> DataFrame:
    """Return each meter's latest reading and last ingestion time. Ties go to the lowest ``seq``. Supports streaming."""
    ordered_reading = F.struct(
        "reading_ts",
        F.bitwise_not("seq").alias("earliness"),
        "seq",
        "building",
        "consumption_kwh",
    )
    latest_per_meter = (
        _filter_identified_readings(raw_readings)
        .groupBy("meter_id")
        .agg(
            F.max(ordered_reading).alias("newest"),
            F.max("ingested_at").alias("last_heard_at"),
        )
    )
    fields = [
        f"newest.{name}"
        for name in ("seq", "building", "consumption_kwh", "reading_ts")
    ]
    return latest_per_meter.select("meter_id", *fields, "last_heard_at")


def flag_silent_meters(
    latest_readings: DataFrame, max_lag_micros: int = 48 * HOUR
) -> DataFrame:
    """Flag meters whose latest reading lags the latest reading overall by more than ``max_lag_micros``."""
    max_reading_ts = latest_readings.agg(F.max("reading_ts")).scalar()
    return latest_readings.withColumn(
        "silent", micros_between(F.col("reading_ts"), max_reading_ts) > max_lag_micros
    )


def find_duplicate_meters(silver: DataFrame) -> DataFrame:
    """Return meters that trigger the quality gate's duplicate id warning, with their extra rows and share of all rows."""
    meter_counts = materialize(silver.groupBy("meter_id").count()).frame
    row_count = F.col("count")
    return meter_counts.filter(row_count > 1).select(
        "meter_id",
        (row_count - 1).alias("extra_rows"),
        (row_count / meter_counts.agg(F.sum(row_count)).scalar()).alias(
            "share_of_rows"
        ),
    )
