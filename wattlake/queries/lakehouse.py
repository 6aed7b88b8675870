"""Queries that build, correct and refresh the bronze, silver and gold tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.errors import AmbiguousMergeError
from wattlake.functions.numbers import is_finite
from wattlake.operators import medallion, merge
from wattlake.operators.consumption import reading_day
from wattlake.operators.frames import union_all
from wattlake.plans import lakehouse
from wattlake.plans.incremental import DailySilver, correct_and_refresh_gold
from wattlake.plans.lake import Lake
from wattlake.schemas import READING_COLUMNS
from wattlake.sources.datasets import read_dataset
from wattlake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Default timestamp for splitting data into initial and incremental loads, or into training and test sets.
DEFAULT_CUTOFF = datetime(2026, 3, 9, tzinfo=UTC)


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and build its silver table from the landed readings."""
    lake = Lake.in_scratch(spark)
    lakehouse.build_silver(read_dataset(spark, data_dir, "meter_readings"), lake.silver)
    return lake


def _read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return medallion.select_reading_columns(
        read_dataset(spark, data_dir, "reading_corrections")
    )


def bronze_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch into bronze or reject it entirely, and count the rows loaded per batch."""
    lake = Lake.in_scratch(spark)
    batch_stats = lakehouse.load_deliveries(
        read_dataset(spark, data_dir, "meter_readings"), lake.bronze
    )
    loaded_counts = (
        lake.bronze.read().groupBy("batch_id").agg(F.count("*").alias("loaded_rows"))
    )
    return batch_stats.join(loaded_counts, "batch_id", "left").fillna(
        {"loaded_rows": 0}
    )


def load_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed directly into bronze and return it along with the records that failed the schema check."""
    lake = Lake.in_scratch(spark)
    lakehouse.load_records(
        read_dataset(spark, data_dir, "reading_feed", spread=True),
        lake.bronze,
        lake.misfit_records,
    )
    return union_all([lake.bronze.read(), lake.misfit_records.read().drop("payload")])


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first occurrence of each along with its occurrence count."""
    deduplicated = medallion.deduplicate_with_counts(
        read_dataset(spark, data_dir, "meter_readings")
    )
    return deduplicated.select("seq", *READING_COLUMNS, "copies")


def silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the landed readings and read it back."""
    return create_lake_with_silver(spark, data_dir).silver.read()


def bronze_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the topic and read it back."""
    lake = Lake.in_scratch(spark)
    lakehouse.build_silver_from_messages(
        read_dataset(spark, data_dir, "reading_messages", spread=True), lake
    )
    return lake.silver.read()


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver table into gold and read it back."""
    lake = create_lake_with_silver(spark, data_dir)
    lakehouse.build_gold(lake.silver, lake.gold)
    return lake.gold.read()


def lakehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed readings through bronze and silver, merge corrections by meter, and return gold."""
    lake = Lake.in_scratch(spark)
    lakehouse.run_lakehouse(
        read_dataset(spark, data_dir, "meter_readings"),
        _read_corrections(spark, data_dir),
        lake,
    )
    return lake.gold.read()


def publish_standard_tables_job(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = ("parquet", "orc")
) -> DataFrame:
    """Write silver and gold in each format, merge corrections, and read both by path as an external tool would."""

    def publish(table_format: str) -> DataFrame:
        lake = Lake(spark, new_scratch_path(spark, "lake"), table_format=table_format)
        readings = read_dataset(spark, data_dir, "meter_readings")
        lakehouse.build_silver(
            lakehouse.quarantine_incomplete_readings(
                readings, lake.incomplete_readings
            ),
            lake.silver,
        )
        lakehouse.build_gold(lake.silver, lake.gold)
        lakehouse.apply_corrections(_read_corrections(spark, data_dir), lake)
        lakehouse.build_gold(lake.silver, lake.gold)

        silver, gold = (
            spark.read.load(table.path, table_format)
            for table in (lake.silver, lake.gold)
        )
        building_stats = silver.groupBy("building").agg(
            F.count("*").alias("silver_rows"),
            F.count_distinct("meter_id").alias("meters"),
            F.max("reading_ts").alias("last_reading_ts"),
        )
        return gold.join(building_stats, "building", "left").select(
            F.lit(table_format).alias("table_format"), "*"
        )

    return union_all(map(publish, formats))


def _merge_with_change_types(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    previous_columns: Mapping[str, str],
) -> DataFrame:
    silver = medallion.to_silver(read_dataset(spark, data_dir, "meter_readings"))
    null_columns = {
        name: F.lit(None).cast(silver.schema[column].dataType)
        for column, name in previous_columns.items()
    }
    table = Lake.in_scratch(spark).silver
    table.overwrite(
        silver.select(F.lit(merge.KEPT).alias("change_type"), "*").withColumns(
            null_columns
        )
    )
    lakehouse.merge_into(
        table, _read_corrections(spark, data_dir), keys, previous=previous_columns
    )
    return table.read()


def upsert_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into silver by meter, overwriting all of a meter's rows with its latest correction."""
    return _merge_with_change_types(spark, data_dir, lakehouse.METER_KEY, {})


def upsert_by_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into silver by meter and timestamp, preserving each meter's history."""
    return _merge_with_change_types(
        spark,
        data_dir,
        lakehouse.METER_READING_KEY,
        {"consumption_kwh": "previous_kwh"},
    )


def upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to merge corrections by meter without deduplicating them, and return the meters with ambiguous matches."""
    silver = create_lake_with_silver(spark, data_dir).silver
    corrections = _read_corrections(spark, data_dir)
    silver_before_merge = silver.read()
    try:
        lakehouse.merge_into(
            silver, corrections, lakehouse.METER_KEY, latest_wins=False
        )
    except AmbiguousMergeError as exc:
        log.info("the merge was refused: %s", exc)
        return exc.conflicts
    return merge.find_merge_conflicts(
        silver_before_merge, corrections, lakehouse.METER_KEY
    )


def incremental_silver_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build silver from readings ingested before the cutoff, load the rest incrementally, and summarize by day."""
    readings = read_dataset(spark, data_dir, "meter_readings")
    is_increment = F.col("ingested_at") >= cutoff
    silver = DailySilver(spark, Lake.in_scratch(spark).path("daily_silver"))
    silver.add(readings.filter(~is_increment))
    silver.add(readings.filter(is_increment))
    kwh = F.col("consumption_kwh")
    return (
        silver.read()
        .groupBy(reading_day())
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_increment).alias("added_rows"),
            F.count_distinct("meter_id").alias("meters"),
            F.sum(F.when(is_finite(kwh), kwh).otherwise(0.0)).alias("finite_kwh"),
        )
    )


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and return gold, recomputing only the affected buildings."""
    lake = create_lake_with_silver(spark, data_dir)
    lakehouse.build_gold(lake.silver, lake.gold)
    return correct_and_refresh_gold(_read_corrections(spark, data_dir), lake)
