"""Run streaming queries with exactly-once writes to their target tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattlake.session import temporary_settings
from wattlake.sources.scratch import scratch_block
from wattlake.sources.tables import Table, WriteId

BatchWriter = Callable[[DataFrame, WriteId], object]

# Per-reading state is too large for the heap, so use RocksDB unless the session configures another state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_query_start_lock = threading.RLock()


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries, checkpointing them under the ``checkpoints`` directory.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until stopped. Without one, they process all
    available data and terminate. ``state_partitions`` sets the number of state store partitions for a new stateful
    query and defaults to the session's shuffle partition count.
    """

    checkpoints: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_writer: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query ``name``. A retried batch is passed to ``batch_writer`` with the same write ID."""
        spark = stream_df.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is tied to the checkpoint, so it changes whenever the batch IDs are reset.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_block(spark):
                batch_writer(batch_df, WriteId(f"{name}-{query_id}", batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        stream_writer = (
            stream_df.writeStream.foreachBatch(write_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        with _query_start_lock:
            return stream_writer.option(
                "checkpointLocation", f"{self.checkpoints}/{name}"
            ).start()

    def follow(
        self,
        name: str,
        aggregated_df: DataFrame,
        table: Table,
        batch_writer: BatchWriter | None = None,
    ) -> StreamingQuery:
        """Start or resume a stateful query that writes its updates to ``table`` with ``batch_writer`` (default: append)."""
        spark = aggregated_df.sparkSession

        def write_idempotently(updates_df: DataFrame, write_id: WriteId) -> None:
            if table.has_applied(write_id):
                # This retried batch is already written, but Spark only commits its state if the batch is evaluated.
                updates_df.write.format("noop").mode("append").save()
            else:
                (batch_writer or table.append)(updates_df, write_id)

        # A query copies the session config at startup, so the overrides are only needed while it starts.
        with _query_start_lock, temporary_settings(spark, self._state_settings(spark)):
            return self.start(name, aggregated_df, write_idempotently, "update")

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        settings = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
