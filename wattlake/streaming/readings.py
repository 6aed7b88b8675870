"""Streaming jobs that maintain the meter reading tables. Each job returns the queries it started.

Jobs add to the existing table contents, and deduplication state is scoped to each job's checkpoint. Truncate the
target tables before replaying a source from the beginning with a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake.functions.times import HOUR, micros_between
from wattlake.operators import medallion, merge, rules, validation
from wattlake.operators.ordered import first_per_key
from wattlake.plans.ingest import ingest
from wattlake.plans.lake import Lake
from wattlake.plans.lakehouse import METER_KEY
from wattlake.plans.merged_table import MergeOnReadTable
from wattlake.schemas import READING_COLUMNS, READING_KEY
from wattlake.sources.scratch import cached, materialize
from wattlake.sources.tables import Table, WriteId
from wattlake.streaming.runner import BatchWriter, StreamRunner
from wattlake.streaming.state import ReadingDedupStore, deduplicate_keep_first


def stream_ingest(
    feed: DataFrame, runner: StreamRunner, lake: Lake
) -> list[StreamingQuery]:
    """Validate a streaming feed, appending valid records to ``lake.messages`` and the rest to ``lake.dead_letters``."""

    def ingest_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        ingest(batch_df, lake.messages, lake.dead_letters, write_id)

    return [runner.start("ingest", feed, ingest_batch)]


def _make_deduplicating_silver_writer(
    query_name: str, runner: StreamRunner, lake: Lake, writer: BatchWriter
) -> BatchWriter:
    """Wrap ``writer`` to deduplicate readings across the query's micro-batches and apply the silver quality rules."""
    dedup_store = ReadingDedupStore(
        lake.spark, f"{runner.checkpoints}/{query_name}-seen", lake.free_after
    )

    def write_new_readings(readings_df: DataFrame, write_id: WriteId) -> None:
        with dedup_store.admit(readings_df, write_id) as new_readings_df:
            writer(new_readings_df.filter(rules.SILVER_RULES.passes()), write_id)

    return write_new_readings


def stream_silver(
    messages: DataFrame, runner: StreamRunner, lake: Lake
) -> list[StreamingQuery]:
    """Append deduplicated readings from a message stream to silver, quarantining malformed messages."""
    write_silver = _make_deduplicating_silver_writer(
        "silver", runner, lake, lake.silver.append
    )

    def route_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(batch_df) as decoded_df:
            lake.unfit_messages.append(validation.unfit_messages(decoded_df), write_id)
            write_silver(validation.select_valid_readings(decoded_df), write_id)

    return [
        runner.start(
            "silver",
            validation.select_decoded_routing_columns(
                validation.decode_messages(messages)
            ),
            route_batch,
        )
    ]


def stream_bounded_dedup(
    landed: DataFrame, runner: StreamRunner, lake: Lake, hours: int = 6
) -> list[StreamingQuery]:
    """Deduplicate readings that arrive within ``hours`` of their event time, and store the rest for backfill.

    A reading's state is evicted once no on-time duplicate can arrive. The stream must be ordered by ``ingested_at``.
    """
    delay = micros_between(F.col("reading_ts"), F.col("ingested_at"))
    readings_df = landed.select("seq", *READING_COLUMNS, "ingested_at")
    # Future-dated rows must not advance the watermark, or clock skew would cause on-time rows to be dropped.
    watermarked_df = readings_df.filter(delay.between(0, hours * HOUR)).withWatermark(
        "reading_ts", f"{hours} hours 1 second"
    )
    deduped_df = deduplicate_keep_first(
        watermarked_df.union(readings_df.filter(delay < 0)),
        READING_KEY,
        ["ingested_at", "seq"],
    )
    return [
        runner.follow(
            "timely", medallion.select_reading_columns(deduped_df), lake.timely_readings
        ),
        runner.start(
            "late",
            landed.filter(delay.isNull() | (delay > hours * HOUR)),
            lake.late_readings.append,
        ),
    ]


def backfill_late(lake: Lake) -> int:
    """Append the late readings from ``stream_bounded_dedup`` that have no on-time duplicate, and return their count.

    Run this while the stream is stopped. The backfill is idempotent.
    """
    timely_table = lake.timely_readings
    late_df = lake.late_readings.read()
    deduped = materialize(
        medallion.select_reading_columns(
            first_per_key(late_df, READING_KEY, ["ingested_at", "seq"])
        )
    )
    joined_df = medallion.with_stored_seq(deduped, timely_table.read())
    return timely_table.append(
        joined_df.filter(F.col("stored_seq").isNull()).drop("stored_seq")
    )


def stream_upsert(
    corrections: DataFrame, runner: StreamRunner, silver: MergeOnReadTable
) -> list[StreamingQuery]:
    """Upsert streaming corrections into silver by meter, updating ``correction_seq`` if silver has that column.

    Each micro-batch writes only its corrections, so this can run concurrently with ``stream_silver``.
    """

    def merge_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        latest_df = merge.get_latest_changes(
            batch_df.withColumn("correction_seq", F.col("seq")), METER_KEY
        )
        silver.merge(materialize(latest_df), METER_KEY, write_id=write_id)

    return [
        runner.start(
            "upsert", medallion.select_reading_columns(corrections), merge_batch
        )
    ]


def _make_incremental_aggregate_writer(
    table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> BatchWriter:
    """Return a writer that aggregates each micro-batch and merges it into the affected partitions of ``table``."""

    def merge_aggregates(batch_df: DataFrame, write_id: WriteId) -> int:
        batch_agg_df = aggregate(batch_df)
        if table.exists():
            return table.rewrite(
                lambda existing_df: combine(existing_df.unionByName(batch_agg_df)),
                batch_agg_df,
                write_id,
            )
        return table.overwrite(batch_agg_df, write_id)

    return merge_aggregates


def stream_gold(
    feed: DataFrame, runner: StreamRunner, lake: Lake
) -> list[StreamingQuery]:
    """Incrementally update gold from the raw feed, deduplicating valid readings and dead-lettering invalid records."""
    write_totals = _make_incremental_aggregate_writer(
        lake.gold, medallion.to_gold, medallion.combine_gold
    )
    write_gold = _make_deduplicating_silver_writer("gold", runner, lake, write_totals)

    def route_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(batch_df) as validated_df:
            lake.dead_letters.append(validation.dead_letters(validated_df), write_id)
            write_gold(validation.accepted(validated_df), write_id)

    return [
        runner.start(
            "gold",
            validation.select_routing_columns(validation.validate(feed)),
            route_batch,
        )
    ]


def stream_hourly(
    messages: DataFrame, runner: StreamRunner, lake: Lake
) -> list[StreamingQuery]:
    """Incrementally update hourly consumption per building. A late reading rewrites only its daily partition."""
    readings_df = validation.select_valid_readings(validation.decode_messages(messages))
    write_hourly = _make_incremental_aggregate_writer(
        lake.hourly, medallion.to_hourly, medallion.combine_hourly
    )
    return [
        runner.start(
            "hourly",
            readings_df,
            _make_deduplicating_silver_writer("hourly", runner, lake, write_hourly),
        )
    ]
