"""Queries on building and meter consumption over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import activity, baselines, consumption, medallion
from wattlake.plans.lake import Lake
from wattlake.sources.datasets import read_dataset


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated meter readings."""
    return medallion.clean_readings(read_dataset(spark, data_dir, "meter_readings"))


def building_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's daily consumption, with its trailing-week consumption and share of the daily total."""
    return consumption.compute_daily_consumption(clean_readings(spark, data_dir))


def building_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each building's peak hour with its typical hour."""
    return consumption.find_peak_hours(clean_readings(spark, data_dir))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of each building's readings."""
    return consumption.compute_consumption_quantiles(clean_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each meter's readings, relative to its usual reporting interval."""
    return consumption.reading_gaps(clean_readings(spark, data_dir))


def meter_building_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each meter's building assignments."""
    return consumption.compute_building_history(clean_readings(spark, data_dir))


def meter_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's baseline range after removing all outliers."""
    return baselines.compute_meter_baselines(clean_readings(spark, data_dir))


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist compact daily summaries and use them to estimate distinct meters and readings per day and week."""
    summaries = Lake.in_scratch(spark).table("daily_summaries")
    summaries.overwrite(
        activity.daily_summaries(read_dataset(spark, data_dir, "meter_readings"))
    )
    return activity.estimate_active_meters(summaries.read())
