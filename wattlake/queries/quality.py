"""Queries that run the quality gate on whole tables and individual batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import activity, medallion
from wattlake.operators.gate import QualityGate
from wattlake.plans import lakehouse
from wattlake.plans.lake import Lake
from wattlake.queries.lakehouse import create_lake_with_silver
from wattlake.sources.datasets import read_dataset


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality gate metrics and the verdict for silver. Jobs that must stop on a failure call ``enforce``."""
    return QualityGate().inspect(create_lake_with_silver(spark, data_dir).silver.read())


def gate_null_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading column's null ratio and whether it exceeds the quality gate threshold."""
    return QualityGate().null_ratios(read_dataset(spark, data_dir, "meter_readings"))


def gate_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed value that fails a column check. Redelivered rows are reported once."""
    failure_cases = QualityGate().failure_cases(
        read_dataset(spark, data_dir, "meter_readings")
    )
    bad_kwh = F.when(
        F.col("failed_check") == "greater_than_zero", F.col("consumption_kwh")
    )
    return failure_cases.select(
        "seq", "column_name", "batch_id", "failed_check", bad_kwh.alias("bad_kwh")
    ).distinct()


def gate_duplicate_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-meter breakdown of the quality gate's duplicate meter ID warning."""
    return activity.find_duplicate_meters(
        medallion.to_silver(read_dataset(spark, data_dir, "meter_readings"))
    )


def gate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality gate metrics and the verdict for each batch."""
    return QualityGate().report(
        read_dataset(spark, data_dir, "meter_readings"), by=["batch_id"]
    )


def promote_passing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the batches that pass the quality gate and quarantine the rest."""
    lake = Lake.in_scratch(spark)
    lakehouse.promote_passing_batches(
        read_dataset(spark, data_dir, "meter_readings"), lake
    )
    return lake.gold.read()
