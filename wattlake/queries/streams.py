"""Streaming jobs, each run by replaying a stored dataset in several batches and restarting between them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import medallion
from wattlake.plans.answering import QuestionAnswerer
from wattlake.plans.indexing import DocumentIndex
from wattlake.plans.ingest import combine_routed_records
from wattlake.plans.lake import Lake
from wattlake.queries.search import build_and_save_keyword_index
from wattlake.schemas import READING_COLUMNS
from wattlake.sources.datasets import read_dataset
from wattlake.sources.scratch import new_scratch_path
from wattlake.streaming import documents, monitors, readings
from wattlake.streaming.lakehouse import StreamingLakehouse
from wattlake.streaming.replay import replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the streaming feed and return the resulting messages and dead-letter records."""
    lake = Lake.in_scratch(spark)
    replay(
        read_dataset(spark, data_dir, "reading_feed"),
        "seq",
        partial(readings.stream_ingest, lake=lake),
    )
    return combine_routed_records(lake.messages.read(), lake.dead_letters.read()).drop(
        "meter_key"
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver table from the message topic and return it."""
    lake = Lake.in_scratch(spark)
    replay(
        read_dataset(spark, data_dir, "reading_messages"),
        "seq",
        partial(readings.stream_silver, lake=lake),
    )
    return lake.silver.read()


def _build_deduplicated_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.in_scratch(spark)
    raw_readings = read_dataset(spark, data_dir, "meter_readings")
    replay(
        raw_readings, "ingested_at", partial(readings.stream_bounded_dedup, lake=lake)
    )
    return lake


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time readings, deduplicated by a stream that retains six hours of state."""
    return _build_deduplicated_lake(spark, data_dir).timely_readings.read()


def backfill_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deduplicated readings after a batch backfill of those too late for the stream's six-hour limit."""
    lake = _build_deduplicated_lake(spark, data_dir)
    readings.backfill_late(lake)
    return lake.timely_readings.read()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of corrections into the silver table and return its rows with their ``correction_seq``."""
    silver = Lake.in_scratch(spark).silver
    uncorrected = medallion.to_silver(read_dataset(spark, data_dir, "meter_readings"))
    silver.overwrite(uncorrected.withColumn("correction_seq", F.lit(None).cast("long")))
    replay(
        read_dataset(spark, data_dir, "reading_corrections"),
        "seq",
        partial(readings.stream_upsert, silver=silver),
    )
    return silver.read().select(*READING_COLUMNS, "correction_seq")


def live_lakehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and corrections concurrently into one silver table and return the updated gold table."""
    lake = Lake.in_scratch(spark)
    sources = [
        read_dataset(spark, data_dir, name)
        for name in ("reading_feed", "reading_corrections")
    ]
    replay(sources, "seq", StreamingLakehouse(lake).start)
    return lake.gold.read()


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold table from the raw feed and return it."""
    lake = Lake.in_scratch(spark)
    replay(
        read_dataset(spark, data_dir, "reading_feed"),
        "seq",
        partial(readings.stream_gold, lake=lake),
    )
    return lake.gold.read()


def stream_hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly consumption per building from the message topic, including late readings."""
    lake = Lake.in_scratch(spark)
    replay(
        read_dataset(spark, data_dir, "reading_messages"),
        "seq",
        partial(readings.stream_hourly, lake=lake),
    )
    return lake.hourly.read()


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result for each one-hour sliding window of ingested readings."""
    monitor = monitors.GateMonitor(Lake.in_scratch(spark).gate_verdicts)
    replay(
        read_dataset(spark, data_dir, "meter_readings"), "ingested_at", monitor.start
    )
    return monitor.read()


def stream_meter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each meter and whether the meter has stopped reporting."""
    monitor = monitors.MeterMonitor(Lake.in_scratch(spark).meter_status)
    replay(read_dataset(spark, data_dir, "meter_readings"), "seq", monitor.start)
    return monitor.read()


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each run from the lineage event stream."""
    monitor = monitors.RunMonitor(Lake.in_scratch(spark).run_status)
    replay(read_dataset(spark, data_dir, "lineage_events"), "event_time", monitor.start)
    return monitor.read()


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index a stream of documents and return the indexed chunks."""
    index = DocumentIndex(spark, new_scratch_path(spark, "index"))
    source_docs = read_dataset(spark, data_dir, "guide_docs", spread=True)
    replay(source_docs, "doc_id", partial(documents.stream_index, index=index))
    return index.read().chunks.select(
        "file_path", "page", "chunk_no", "doc_id", "chunk_text"
    )


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a stream of questions and return the saved answers."""
    answers = Lake.in_scratch(spark).answers
    answerer = QuestionAnswerer(
        read_dataset(spark, data_dir, "stored_chunks"),
        build_and_save_keyword_index(spark, data_dir),
    )
    job = partial(documents.stream_answers, answerer=answerer, answers=answers)
    replay(read_dataset(spark, data_dir, "user_questions"), "query_id", job)
    return answers.read()
