"""Streaming monitors for data quality, meters and job runs. ``start`` maintains a table and ``read`` queries it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake.operators import activity, lineage
from wattlake.operators.gate import QualityGate
from wattlake.sources.tables import Table, WriteId
from wattlake.streaming.runner import StreamRunner
from wattlake.streaming.state import KeyedTable, PartialAggregateTable


class GateMonitor:
    """Evaluates a quality gate on the readings ingested in each sliding window."""

    def __init__(
        self,
        table: Table,
        gate: QualityGate = QualityGate(),
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        self.totals = PartialAggregateTable(table, _sum_by_window)
        self.gate = gate
        self.length = length
        self.slide = slide

    def start(
        self, readings_df: DataFrame, runner: StreamRunner
    ) -> list[StreamingQuery]:
        """Start aggregating readings by window. Input may be out of order, and late rows are never dropped."""

        def aggregate_batch(batch_df: DataFrame, write_id: WriteId) -> None:
            windowed_df = batch_df.withColumn(
                "window_start", F.window("ingested_at", self.length, self.slide).start
            )
            self.totals.add(self.gate.totals(windowed_df, ["window_start"]), write_id)

        return [runner.start("gate_monitor", readings_df, aggregate_batch)]

    def read(self) -> DataFrame:
        """Return the current quality gate result for each non-empty window."""
        return self.gate.verdicts_of_totals(self.totals.read(), ["window_start"])


def _sum_by_window(totals: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in totals.columns if name != "window_start"
    )
    return totals.groupBy("window_start").agg(*sum_exprs)


class MeterMonitor:
    """Tracks the latest reading for each meter."""

    def __init__(self, table: Table):
        self.latest = KeyedTable(table, ["meter_id"])

    def start(
        self, readings_df: DataFrame, runner: StreamRunner
    ) -> list[StreamingQuery]:
        """Start tracking readings, with one state entry per meter. Input may be out of order."""
        return self.latest.follow(
            "meter_monitor", activity.get_latest_readings(readings_df), runner
        )

    def read(self) -> DataFrame:
        """Return each meter's status. ``silent`` is computed on read, as it can change without a new reading."""
        return activity.flag_silent_meters(self.latest.read())


class RunMonitor:
    """Tracks the status of each job run."""

    def __init__(self, table: Table):
        self.milestones = PartialAggregateTable(table, lineage.combine_milestones)

    def start(self, events_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        """Start consuming lineage events in any order. An end event counts regardless of when it arrives."""

        def record_milestones(batch_df: DataFrame, write_id: WriteId) -> None:
            self.milestones.add(lineage.compute_run_milestones(batch_df), write_id)

        return [runner.start("run_monitor", events_df, record_milestones)]

    def read(self) -> DataFrame:
        """Return the status of each run, marking runs that never ended as stalled."""
        return lineage.compute_run_status(self.milestones.read())
