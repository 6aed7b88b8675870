"""Table locations for a single deployment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession

from wattlake.plans.merged_table import MergeOnReadTable
from wattlake.sources.layouts import DailyPartitioning
from wattlake.sources.scratch import new_scratch_path
from wattlake.sources.standard_tables import StandardTable
from wattlake.sources.tables import Table


class Lake:
    """The pipeline's tables, each stored at ``root/<name>`` unless ``silver`` or ``gold`` overrides its path.

    If ``table_format`` is set, silver and gold are stored in that format so that external tools can read them, and only
    batch jobs can write them. ``free_after`` is passed to ``Table``. Assign to an attribute to replace any table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        silver: str | None = None,
        gold: str | None = None,
        table_format: str | None = None,
        free_after: timedelta | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.free_after = free_after
        silver, gold = silver or self.path("silver"), gold or self.path("gold")
        if table_format:
            self.silver, self.gold = (
                StandardTable(spark, path, table_format) for path in (silver, gold)
            )
        else:
            self.silver = MergeOnReadTable(spark, silver, free_after=free_after)
            self.gold = Table(spark, gold, free_after=free_after)
        self.messages = self.table("messages")
        self.dead_letters = self.table("dead_letters")
        self.recoveries = self.table("recoveries")
        self.unfit_messages = self.table("unfit_messages")
        self.incomplete_readings = self.table("incomplete_readings")
        self.incomplete_corrections = self.table("incomplete_corrections")
        self.quarantine = self.table("quarantine")
        self.bronze = self.table("bronze")
        self.misfit_records = self.table("misfit_records")
        self.timely_readings = self.table("timely_readings")
        self.late_readings = self.table("late_readings")
        self.stale_buildings = self.table("stale_buildings")
        self.hourly = self.table("hourly", DailyPartitioning("hour_start"))
        self.gate_verdicts = self.table("gate_verdicts")
        self.meter_status = self.table("meter_status")
        self.run_status = self.table("run_status")
        self.rankings = self.table("rankings")
        self.answers = self.table("answers")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty, temporary lake that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return f"{self.root}/{name}"

    def table(self, name: str, partitioning: DailyPartitioning | None = None) -> Table:
        """Return the table ``name`` under the lake root."""
        return Table(
            self.spark, self.path(name), partitioning, free_after=self.free_after
        )
