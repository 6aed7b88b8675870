"""Incremental updates to the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import medallion, merge, rules
from wattlake.operators.skew import lookup_join
from wattlake.plans.lake import Lake
from wattlake.plans.lakehouse import METER_READING_KEY, apply_changes
from wattlake.schemas import READING_COLUMNS, READING_KEY
from wattlake.sources.layouts import DailyPartitioning
from wattlake.sources.scratch import materialize
from wattlake.sources.tables import Table


class DailySilver:
    """A silver table, partitioned by reading date, that tolerates out-of-order and replayed batches.

    The first occurrence of a reading is stored even if it fails the silver rules, and is filtered out on read,
    because later duplicates must still be deduplicated against it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.first_copies = Table(spark, path, DailyPartitioning("reading_ts"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch's new readings, deduplicating only against the keys in the date partitions it covers.

        An existing partition is rewritten only in the rare case that the batch has an earlier copy of a stored reading.
        """
        table = self.first_copies
        deduplicated = medallion.first_copies(
            batch.select("seq", *READING_COLUMNS, "ingested_at")
        )
        if not table.exists():
            table.overwrite(deduplicated)
            return
        incoming = materialize(deduplicated)
        joined = medallion.with_stored_seq(incoming, table.read(incoming.frame))
        upserts = materialize(
            joined.filter("stored_seq IS NULL OR seq < stored_seq")
        ).frame
        updates = upserts.filter("stored_seq IS NOT NULL")
        join_key = F.struct(*READING_KEY).alias("key")

        def apply_upserts(existing: DataFrame) -> DataFrame:
            unchanged = existing.select("*", join_key).join(
                updates.select(join_key), "key", "left_anti"
            )
            return unchanged.drop("key").unionByName(upserts.drop("stored_seq"))

        table.rewrite(apply_upserts, updates)

    def read(self) -> DataFrame:
        """Return all stored readings that pass the silver rules, with their ingestion time."""
        return self.first_copies.read().filter(rules.SILVER_RULES.passes())


def correct_and_refresh_gold(corrections: DataFrame, lake: Lake) -> DataFrame:
    """Merge corrections into silver by reading key and recompute gold for the affected buildings only.

    Returns gold with a ``refreshed`` flag marking the recomputed rows. Affected buildings are recorded before silver
    is updated and cleared after gold is, so if a run fails in between, the next run completes the refresh.
    """
    source = materialize(
        merge.get_latest_changes(
            medallion.select_reading_columns(corrections), METER_READING_KEY
        )
    )
    keys = source.derive(source.frame.select(*METER_READING_KEY).dropna())
    existing_readings = lookup_join(
        lake.silver.read(), keys, METER_READING_KEY, "left_semi"
    )
    lake.stale_buildings.append(
        existing_readings.select("building")
        .union(source.frame.select("building"))
        .distinct()
    )
    apply_changes(lake.silver, source, METER_READING_KEY)

    # Wrap the building in a struct to make the join null-safe.
    building_key = F.struct("building").alias("place")
    stale_buildings = materialize(
        lake.stale_buildings.read()
        .select(building_key, F.lit(True).alias("refreshed"))
        .distinct()
    )

    def join_stale_buildings(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.select("*", building_key), stale_buildings, ["place"], how
        ).drop("place")

    recomputed = medallion.to_gold(
        join_stale_buildings(lake.silver.read(), "left_semi")
    )
    lake.gold.rewrite(
        lambda existing: join_stale_buildings(existing, "left_anti").unionByName(
            recomputed
        )
    )
    lake.stale_buildings.clear()
    return join_stale_buildings(lake.gold.read(), "left").fillna({"refreshed": False})
