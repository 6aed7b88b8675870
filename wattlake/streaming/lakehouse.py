"""Incremental maintenance of the silver and gold tables from concurrent feed and correction streams."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake.operators import medallion, rules, validation
from wattlake.operators.frames import union_all
from wattlake.operators.merge import ARRIVED, ISSUED
from wattlake.operators.skew import lookup_join
from wattlake.plans.lake import Lake
from wattlake.plans.lakehouse import METER_KEY
from wattlake.plans.merged_table import LOAD_NO, MERGE_NO, MergeOnReadSnapshot
from wattlake.schemas import READING_SCHEMA, READING_COLUMNS
from wattlake.sources.scratch import cached, materialize
from wattlake.sources.tables import WriteId
from wattlake.streaming.runner import StreamRunner
from wattlake.streaming.state import ReadingDedupStore

_SILVER_SCHEMA = (
    f"seq bigint, {READING_SCHEMA}, received_at timestamp, correction_seq bigint"
)


class StreamingLakehouse:
    """Streams readings and corrections into silver and keeps gold up to date.

    A correction overwrites its meter's readings that were received at or before its issue time. This uses the records'
    own timestamps, so the result does not depend on which stream is ahead. Gold is rolled up from a table of totals
    per meter and building. New readings are added to those totals incrementally, and only the meters affected by a
    correction are recomputed from silver.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.meter_totals = lake.table("meter_totals")
        self._refreshing = threading.Lock()

    def start(
        self, feed_df: DataFrame, corrections_df: DataFrame, runner: StreamRunner
    ) -> list[StreamingQuery]:
        """Start or resume both streams, dead-lettering invalid records and quarantining incomplete corrections."""
        lake = self.lake
        if not lake.silver.exists():
            lake.silver.append(
                lake.spark.read.schema(_SILVER_SCHEMA).parquet(), arrived="received_at"
            )
        dedup_store = ReadingDedupStore(
            lake.spark, f"{runner.checkpoints}/feed-seen", lake.free_after
        )

        def process_feed_batch(batch_df: DataFrame, write_id: WriteId) -> None:
            with cached(batch_df) as validated_df:
                lake.dead_letters.append(
                    validation.dead_letters(validated_df), write_id
                )
                with dedup_store.admit(
                    validation.accepted(validated_df, "received_at"), write_id
                ) as new_readings_df:
                    lake.silver.append(new_readings_df, write_id, arrived="received_at")
            self.refresh_gold()

        def process_corrections_batch(batch_df: DataFrame, write_id: WriteId) -> None:
            lake.incomplete_corrections.append(
                batch_df.filter(~rules.BRONZE_RULES.passes()), write_id
            )
            complete_df = batch_df.filter(rules.BRONZE_RULES.passes()).select(
                "seq", *READING_COLUMNS, "issued_at"
            )
            changes = materialize(
                complete_df.withColumn("correction_seq", F.col("seq"))
            )
            lake.silver.merge(changes, METER_KEY, write_id=write_id, issued="issued_at")
            self.refresh_gold()

        return [
            runner.start("feed", validation.validate(feed_df), process_feed_batch),
            runner.start("corrections", corrections_df, process_corrections_batch),
        ]

    def refresh_gold(self) -> None:
        """Update gold from silver. This is idempotent because the totals record the last load and merge processed."""
        with self._refreshing:
            silver = self.lake.silver.view()
            progress = self.meter_totals.notes
            if (silver.loads, silver.merges) != (
                progress.get("loads"),
                progress.get("merges"),
            ):
                totals_df = self._updated_totals(
                    silver, progress.get("loads", 0), progress.get("merges", 0)
                )
                self.meter_totals.overwrite(
                    totals_df, loads=silver.loads, merges=silver.merges
                )
            self.lake.gold.overwrite(
                _combine_gold_totals(self.meter_totals.read(), "building")
            )

    def _updated_totals(
        self, silver: MergeOnReadSnapshot, last_load: int, last_merge: int
    ) -> DataFrame:
        new_readings_df = silver.stored.filter(F.col(LOAD_NO) > last_load)
        totals_df = _aggregate_gold(new_readings_df)
        if self.meter_totals.exists():
            totals_df = _combine_gold_totals(
                totals_df.unionByName(self.meter_totals.read()), "meter_id", "building"
            )
        if silver.pending is None:
            return totals_df

        changes_df = silver.pending.frame
        min_arrival_df = new_readings_df.groupBy("meter_id").agg(
            F.min(ARRIVED).alias(ARRIVED)
        )
        applicable_changes_df = changes_df.join(min_arrival_df, "meter_id").filter(
            F.col(ARRIVED) <= F.col(ISSUED)
        )
        affected_meters = materialize(
            union_all(
                [changes_df.filter(F.col(MERGE_NO) > last_merge), applicable_changes_df]
            )
            .select("meter_id")
            .distinct()
        )
        if not affected_meters.rows:
            return totals_df
        recomputed_df = _aggregate_gold(
            lookup_join(silver.merged(), affected_meters, METER_KEY, "left_semi")
        )
        return lookup_join(
            totals_df, affected_meters, METER_KEY, "left_anti"
        ).unionByName(recomputed_df)


def _aggregate_gold(readings_df: DataFrame) -> DataFrame:
    return medallion.to_gold(
        readings_df,
        ["meter_id", "building"],
        F.count("correction_seq").alias("corrected_readings"),
    )


def _combine_gold_totals(totals_df: DataFrame, *group_cols: str) -> DataFrame:
    return medallion.combine_gold(
        totals_df, group_cols, F.sum("corrected_readings").alias("corrected_readings")
    )
