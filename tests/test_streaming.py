"""Tests for streaming jobs on synthetic input, including restarts and retried micro-batches."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_arrow_table, assert_rows_equal, at, frame
from wattlake.schemas import (
    CORRECTION_SCHEMA,
    FEED_RECORD_SCHEMA,
    LANDED_READING_SCHEMA,
    LINEAGE_EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
)
from wattlake.sources.tables import WriteId
from wattlake.streaming import monitors, readings
from wattlake.streaming.lakehouse import StreamingLakehouse
from wattlake.streaming.replay import replay
from wattlake.streaming.runner import StreamRunner, await_all
from wattlake.streaming.state import KeyedTable, ReadingDedupStore


class CrashingRunner(StreamRunner):
    """Runner that fails after writing a batch but before Spark commits it, so the batch is retried on restart."""

    def start(self, name, stream, write, mode="append"):
        def write_and_crash(batch_df, write_id):
            write(batch_df, write_id)
            raise ConnectionError("made-up crash")

        return super().start(name, stream, write_and_crash, mode)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds an input file and runs a job to completion; ``crash`` fails the first attempt."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, schema, rows, crash=False):
        pq.write_table(
            make_arrow_table(schema, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        stream = spark.readStream.schema(schema).parquet(str(input_dir))
        if crash:
            for query in job(
                stream, CrashingRunner(str(tmp_path / "progress"), state_partitions=1)
            ):
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    await_all([query])
        queries = job(
            stream, StreamRunner(str(tmp_path / "progress"), state_partitions=1)
        )
        await_all(queries)
        return queries

    return run


def payload(kwh: float, hours: float) -> str:
    return json.dumps(
        {
            "meter_id": "M1",
            "building": "Hall",
            "consumption_kwh": kwh,
            "timestamp": str(at(hours)),
        }
    )


def test_retried_batch_does_not_duplicate_messages_or_dead_letters(lake, deliver):
    rows = [(1, at(), payload(1, 0)), (2, at(), payload(-1, 0))]
    deliver(
        partial(readings.stream_ingest, lake=lake), FEED_RECORD_SCHEMA, rows, crash=True
    )
    assert lake.messages.read().count() == lake.dead_letters.read().count() == 1


def test_silver_deduplicates_across_restarts_and_retries(lake, deliver):
    def make_messages(*rows):
        return [
            (seq, None, payload(kwh, hours).encode(), at()) for seq, kwh, hours in rows
        ]

    job = partial(readings.stream_silver, lake=lake)
    deliver(
        job,
        MESSAGE_SCHEMA,
        make_messages((2, 5, 0), (1, 1, 0), (3, -1, 1), (4, "text", 2)),
    )
    deliver(
        job,
        MESSAGE_SCHEMA,
        make_messages((1, 1, 0), (5, 7, 1), (6, 2, 900)),
        crash=True,
    )
    deliver(job, MESSAGE_SCHEMA, make_messages((7, 9, 900), (8, 3, -900)))
    assert_rows_equal(lake.silver.read().select("seq"), [(1,), (6,), (8,)])
    assert_rows_equal(lake.unfit_messages.read().select("seq"), [(4,)])


def test_gold_counts_each_reading_once_after_retry(lake, deliver):
    job = partial(readings.stream_gold, lake=lake)
    deliver(job, FEED_RECORD_SCHEMA, [(1, at(), payload(1, 0)), (2, at(), None)])
    deliver(
        job,
        FEED_RECORD_SCHEMA,
        [(3, at(), payload(9, 0)), (4, at(), payload(3, 1))],
        crash=True,
    )
    deliver(job, FEED_RECORD_SCHEMA, [(5, at(), payload(9, 1))])
    assert_rows_equal(lake.gold.read(), [("Hall", 2, 2.0, 4.0, 3.0, 1.0)])
    assert lake.dead_letters.read().count() == 1


def test_retried_upsert_does_not_insert_duplicates(spark, lake, deliver):
    lake.silver.overwrite(
        frame(spark, f"seq long, {READING_SCHEMA}", [(1, "M1", "Hall", 1.0, at())])
    )
    corrections = [
        (7, at(), None, "Hall", 2.0, at()),
        (8, at(), "M1", "Annex", 3.0, at()),
    ]
    deliver(
        partial(readings.stream_upsert, silver=lake.silver),
        CORRECTION_SCHEMA,
        corrections,
        crash=True,
    )
    assert_rows_equal(
        lake.silver.read().select("seq", "building"), [(1, "Annex"), (7, "Hall")]
    )


def test_silver_and_correction_streams_run_concurrently(spark, lake, tmp_path):
    def make_file_stream(name, schema, rows):
        (tmp_path / name).mkdir()
        for i, row in enumerate(rows):
            pq.write_table(
                make_arrow_table(schema, [row]), tmp_path / name / f"{i}.parquet"
            )
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / name))
        )

    lake.silver.overwrite(
        frame(
            spark,
            f"seq long, {READING_SCHEMA}",
            [(n, f"old {n}", "Hall", 1.0, at()) for n in range(15)],
        )
    )
    messages_df = make_file_stream(
        "topic",
        MESSAGE_SCHEMA,
        [(n, None, payload(1, n).encode(), at()) for n in range(3)],
    )
    corrections_df = make_file_stream(
        "fixes",
        CORRECTION_SCHEMA,
        [(n, at(), f"old {n}", "Annex", 2.0, at()) for n in range(5)],
    )
    runner = StreamRunner(str(tmp_path / "progress"))
    await_all(
        readings.stream_silver(messages_df, runner, lake)
        + readings.stream_upsert(corrections_df, runner, lake.silver)
    )
    assert_rows_equal(
        lake.silver.read().groupBy("building").count(), [("Hall", 13), ("Annex", 5)]
    )


def test_correction_arriving_before_its_readings_is_applied_after_retries(
    spark, lake, deliver, tmp_path
):
    correction_rows = [
        (1, at(5), "M1", "Annex", 9.0, at()),
        (2, at(5), "M1", None, 1.0, at()),
    ]
    frame(spark, CORRECTION_SCHEMA, correction_rows).write.parquet(
        str(tmp_path / "fixes")
    )
    corrections_df = spark.readStream.schema(CORRECTION_SCHEMA).parquet(
        str(tmp_path / "fixes")
    )

    def job(feed_df, runner):
        return StreamingLakehouse(lake).start(feed_df, corrections_df, runner)

    def read_gold():
        return lake.gold.read().select(
            "building", "total_readings", "total_consumption", "corrected_readings"
        )

    deliver(job, FEED_RECORD_SCHEMA, [(1, at(6), payload(1, 0))], crash=True)
    assert_rows_equal(read_gold(), [("Hall", 1, 1.0, 0), ("Annex", 1, 9.0, 1)])
    deliver(
        job,
        FEED_RECORD_SCHEMA,
        [
            (2, at(4), payload(2, 1)),
            (3, at(5), payload(3, 2)),
            (4, at(4), payload(4, 0)),
        ],
    )
    assert_rows_equal(read_gold(), [("Hall", 1, 1.0, 0), ("Annex", 2, 18.0, 2)])
    assert lake.incomplete_corrections.read().count() == 1


def test_gate_monitor_counts_row_that_is_five_hours_late(lake, deliver):
    monitor = monitors.GateMonitor(lake.gate_verdicts)
    for seq, hour in enumerate([5, 5, 0]):
        deliver(
            monitor.start,
            LANDED_READING_SCHEMA,
            [(seq, 0, "M1", "Hall", 1.0, at(), at(hour))],
            crash=seq == 1,
        )
    assert_rows_equal(monitor.read().groupBy("row_count").count(), [(1, 4), (2, 4)])


def test_run_monitor_uses_no_stateful_operators(lake, deliver):
    monitor = monitors.RunMonitor(lake.run_status)
    deliver(
        monitor.start,
        LINEAGE_EVENT_SCHEMA,
        [("run", "FAIL", at(2), "site", "gold", "tool")],
    )
    (query,) = deliver(
        monitor.start,
        LINEAGE_EVENT_SCHEMA,
        [("run", "START", at(1), "site", "gold", "tool")],
    )
    assert not query.lastProgress.stateOperators
    assert_rows_equal(monitor.read(), [("site", "gold", "run", at(1), at(2), "FAIL")])


def test_bounded_dedup_evicts_old_state_and_tolerates_future_timestamps(lake, deliver):
    def make_readings(*rows):
        return [
            (seq, 0, "M1", "Hall", 1.0, at(event_hour), at(arrival_hour))
            for seq, event_hour, arrival_hour in rows
        ]

    job = partial(readings.stream_bounded_dedup, lake=lake)
    deliver(
        job,
        LANDED_READING_SCHEMA,
        make_readings((1, 0, 0), (2, 5000, 1), (3, 14, 14), (4, 20, 20)),
    )
    on_time_query, _ = deliver(
        job, LANDED_READING_SCHEMA, make_readings((5, 14, 20), (6, 0, 20), (7, 13, 20))
    )
    assert on_time_query.lastProgress.stateOperators[0].numRowsRemoved == 1
    deliver(
        job,
        LANDED_READING_SCHEMA,
        make_readings((8, 15, 21), (9, 5000, 21)),
        crash=True,
    )
    deliver(job, LANDED_READING_SCHEMA, make_readings((10, 15, 21)))
    assert_rows_equal(
        lake.timely_readings.read().select("seq"), [(1,), (2,), (3,), (4,), (8,)]
    )
    assert_rows_equal(lake.late_readings.read().select("seq"), [(6,), (7,)])
    assert [readings.backfill_late(lake) for _ in range(2)] == [1, 0]


def test_dedup_store_marks_readings_seen_only_after_batch_succeeds(spark, lake):
    dedup_store = ReadingDedupStore(spark, lake.path("seen"))
    dedup_store.table.max_folders = 2
    for batch_id in range(3):
        batch_df = frame(
            spark,
            f"seq long, {READING_SCHEMA}",
            [(seq, "M1", "Hall", 1.0, at(seq)) for seq in range(batch_id + 1)],
        )
        with pytest.raises(ConnectionError), dedup_store.admit(
            batch_df, WriteId("stream", batch_id)
        ):
            raise ConnectionError("made-up crash")
        with dedup_store.admit(batch_df, WriteId("stream", batch_id)) as unseen_df:
            assert_rows_equal(unseen_df.select("seq"), [(batch_id,)])
    assert len(dedup_store.table.folders()) == 1


def test_keyed_table_periodically_compacts_superseded_rows(spark, lake):
    keyed_table = KeyedTable(lake.table("latest"), ["key"], compact_every=2)
    for batch_id, rows in enumerate([[("a", 1), (None, 1)], [("a", 2)], [("a", 3)]]):
        keyed_table.update(
            frame(spark, "key string, value int", rows), WriteId("stream", batch_id)
        )
    assert_rows_equal(keyed_table.read(), [("a", 3), (None, 1)])
    assert keyed_table.table.read().count() == 2


@pytest.mark.parametrize(
    "order",
    [[1, None, 2, 3], [1, 2**53 + 1], [None]],
    ids=["null", "large", "only-null"],
)
def test_replay_delivers_all_rows_with_null_or_large_sort_keys(spark, lake, order):
    rows = list(enumerate(order))
    sink = lake.table("arrived")

    def job(stream, runner):
        return [runner.start("copy", stream, sink.append)]

    replay(frame(spark, "id long, seq long", rows), "seq", job)
    assert_rows_equal(sink.read(), rows)
