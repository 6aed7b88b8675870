"""Streaming state: deduplication backed by Spark's state store or a table, and incrementally updated aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake.functions.times import HOUR
from wattlake.operators.medallion import first_copies, with_stored_seq
from wattlake.operators.ordered import first_per_key
from wattlake.schemas import READING_KEY
from wattlake.sources.layouts import DailyPartitioning
from wattlake.sources.scratch import cached, materialize
from wattlake.sources.tables import Table, WriteId
from wattlake.streaming.runner import StreamRunner

_MAX_LISTED_HOURS = 1000


def deduplicate_keep_first(
    stream_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each key's first row by ``order`` from the first batch containing it.

    ``dropDuplicates`` would pick an arbitrary row from that batch and shuffle all duplicates of a key to one task. An
    aggregation is deterministic and combines duplicates before the shuffle. Because it re-emits a key for every batch
    that contains it, it also tracks each key's first and latest batch timestamps and keeps only keys where they match.
    """
    value_columns = [
        *order,
        *(column for column in stream_df.columns if column not in (*keys, *order)),
    ]
    aggregated_df = (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*value_columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return (
        aggregated_df.filter("is_new")
        .select(*keys, "first.*")
        .select(*stream_df.columns)
    )


class ReadingDedupStore:
    """Stores the key of every processed reading, so duplicates are detected no matter how late they arrive.

    In Spark's state store, these keys would grow without bound on the executors. Instead, they are kept in a table
    partitioned by day and sorted by time. A batch reads only the partitions for its reading dates and pushes a filter
    on its hours down to the scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, free_after: timedelta | None = None
    ):
        self.table = Table(
            spark, path, DailyPartitioning("reading_ts"), free_after=free_after
        )

    @contextmanager
    def admit(self, readings_df: DataFrame, write_id: WriteId) -> Iterator[DataFrame]:
        """Yield the batch's new readings, deduplicated, and record their keys once the ``with`` block succeeds."""
        deduplicated = materialize(first_copies(readings_df))
        if not self.table.exists():
            yield deduplicated.frame
            self._remember(deduplicated.frame, write_id)
            return
        joined_df = with_stored_seq(deduplicated, self._seen_around(deduplicated.frame))
        with cached(
            joined_df.filter(F.col("stored_seq").isNull()).drop("stored_seq")
        ) as new_readings_df:
            yield new_readings_df
            self._remember(new_readings_df, write_id)

    def _seen_around(self, readings_df: DataFrame) -> DataFrame:
        hours = [
            hour
            for (hour,) in readings_df.select(_hour_bucket())
            .distinct()
            .limit(_MAX_LISTED_HOURS + 1)
            .collect()
        ]
        stored_keys_df = self.table.read(readings_df)
        return (
            stored_keys_df.filter(F.col("hour").isin(hours))
            if len(hours) <= _MAX_LISTED_HOURS
            else stored_keys_df
        )

    def _remember(self, new_readings_df: DataFrame, write_id: WriteId) -> None:
        self.table.append(
            new_readings_df.select("seq", *READING_KEY, _hour_bucket().alias("hour")),
            write_id,
        )


def _hour_bucket() -> Column:
    return F.coalesce(F.floor(F.unix_micros("reading_ts") / HOUR), F.lit(0))


@dataclass(frozen=True)
class PartialAggregateTable:
    """A table of per-batch partial aggregates, which ``combine`` merges into fewer rows with the same schema.

    Each batch appends only its own rows, so its cost is independent of table size, executors hold no state, and late
    data is never dropped. The stored rows are compacted every ``combine_every`` batches.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    combine_every: int = 50

    def add(self, partial_df: DataFrame, write_id: WriteId) -> int:
        """Write one batch's partial aggregates, compacting the table when due."""
        if self.table.exists() and write_id.number % self.combine_every == 0:
            return self.table.rewrite(
                lambda existing_df: self.combine(existing_df.unionByName(partial_df)),
                write_id=write_id,
            )
        return self.table.append(partial_df, write_id)

    def read(self) -> DataFrame:
        """Return the combined aggregate over all batches written so far."""
        return self.combine(self.table.read())


class KeyedTable:
    """A table of the latest row per key, populated by a streaming aggregation in update mode.

    Each batch appends only the changed rows. Superseded rows are removed every ``compact_every`` batches.
    """

    def __init__(self, table: Table, keys: Sequence[str], compact_every: int = 50):
        self.table = table
        self._revisions = PartialAggregateTable(
            table,
            lambda df: first_per_key(df, keys, [F.desc("_revision")]),
            compact_every,
        )

    def follow(
        self, name: str, aggregated_df: DataFrame, runner: StreamRunner
    ) -> list[StreamingQuery]:
        """Start or resume the query that keeps the table up to date."""
        return [runner.follow(name, aggregated_df, self.table, self.update)]

    def update(self, updates_df: DataFrame, write_id: WriteId) -> int:
        """Write one batch of changed rows as a new revision."""
        return self._revisions.add(
            updates_df.withColumn("_revision", F.lit(self.table.version)), write_id
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._revisions.read().drop("_revision")
