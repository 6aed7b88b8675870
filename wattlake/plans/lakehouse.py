"""Load, correct and aggregate the bronze, silver and gold reading tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.errors import AmbiguousMergeError, SchemaConflictError, WattlakeError
from wattlake.operators import medallion, merge, rules, validation
from wattlake.operators.frames import union_all
from wattlake.operators.gate import PASSED, QualityGate
from wattlake.operators.skew import lookup_join
from wattlake.plans.lake import Lake
from wattlake.plans.merged_table import MergeOnReadTable
from wattlake.session import run_concurrently
from wattlake.sources.scratch import MaterializedFrame, cached, materialize
from wattlake.sources.standard_tables import StandardTable
from wattlake.sources.tables import Table, WriteId

log = logging.getLogger(__name__)

METER_KEY = ("meter_id",)
METER_READING_KEY = ("meter_id", "reading_ts")

SilverTable = MergeOnReadTable | StandardTable


def quarantine_incomplete_readings(
    readings: DataFrame, quarantine_table: Table
) -> DataFrame:
    """Return readings that match the bronze schema, writing those with a null required field to ``quarantine_table``."""
    incomplete_count = quarantine_table.overwrite(
        readings.filter(~rules.BRONZE_RULES.passes())
    )
    log.info(
        "set %d incomplete rows aside in %s", incomplete_count, quarantine_table.path
    )
    return medallion.select_reading_columns(
        readings.filter(rules.BRONZE_RULES.passes())
    )


def load_deliveries(landed: DataFrame, bronze: Table) -> DataFrame:
    """Append batches to bronze, rejecting any batch that has an incomplete row. Return one summary row per batch."""
    bad_seq = F.when(~rules.BRONZE_RULES.passes(), F.col("seq"))
    batch_stats = materialize(
        landed.groupBy("batch_id").agg(
            F.count("*").alias("row_count"),
            F.count(bad_seq).alias("incomplete_rows"),
            F.min(bad_seq).alias("first_bad_seq"),
        )
    ).frame
    rejected_batch_ids = batch_stats.filter(F.col("incomplete_rows") > 0).select(
        "batch_id"
    )
    bronze.append(lookup_join(landed, rejected_batch_ids, ["batch_id"], "left_anti"))
    return batch_stats


def load_records(feed: DataFrame, bronze: Table, quarantine_table: Table) -> int:
    """Overwrite bronze with the raw JSON records that match its schema, regardless of values, and quarantine the rest."""
    with cached(validation.parse_with_schema(feed.select("seq", "payload"))) as records:
        matches_schema = F.col("misfit").isNull()
        quarantined_count = quarantine_table.overwrite(
            records.filter(~matches_schema).select("seq", "payload", "misfit")
        )
        loaded_count = bronze.overwrite(
            medallion.to_bronze(records.filter(matches_schema))
        )
    log.info(
        "bronze holds %d readings; %d records were set aside",
        loaded_count,
        quarantined_count,
    )
    return loaded_count


def build_silver(bronze: DataFrame, silver: SilverTable) -> int:
    """Overwrite silver with the deduplicated, filtered readings."""
    return silver.overwrite(medallion.to_silver(bronze))


def build_silver_from_messages(
    messages: DataFrame, lake: Lake, check: Callable[[DataFrame], object] | None = None
) -> int:
    """Decode a topic into bronze rows, quarantine invalid messages, and overwrite silver.

    ``check`` is called with the new rows after they are written but before the commit. If it raises, silver is unchanged.
    """
    with cached(
        validation.select_decoded_routing_columns(validation.decode_messages(messages))
    ) as decoded:
        quarantined_count = lake.unfit_messages.overwrite(
            validation.unfit_messages(decoded)
        )
        written_count = lake.silver.overwrite(
            medallion.to_silver(validation.select_valid_readings(decoded)), check=check
        )
    verify_schema_enforcement(lake.silver)
    log.info(
        "silver holds %d readings; %d messages were set aside",
        written_count,
        quarantined_count,
    )
    return written_count


def verify_schema_enforcement(silver: SilverTable) -> SchemaConflictError:
    """Try to append an empty batch with a mistyped column and an extra column, and return the resulting error."""
    probe = (
        silver.read()
        .limit(0)
        .withColumns({"consumption_kwh": F.lit(""), "extra_col": F.lit("")})
    )
    try:
        silver.append(probe)
    except SchemaConflictError as error:
        log.info("schema enforcement is in force: %s", error)
        return error
    raise WattlakeError(
        f"{silver.path} accepted an append that does not fit its schema"
    )


def try_append_batches(silver: SilverTable, batches: Sequence[DataFrame]) -> DataFrame:
    """Append each batch that matches the silver schema, skipping those that are rejected.

    Return one row per batch, with the conflicting columns and the state of the table after the attempt.
    """
    outcomes = []
    for batch_no, batch in enumerate(batches, start=1):
        conflicts = {}
        try:
            silver.append(batch)
        except SchemaConflictError as error:
            log.info("offer %d was refused: %s", batch_no, error)
            conflicts = error.conflicts
        outcomes.append(
            silver.read().agg(
                F.lit(batch_no).alias("offer_no"),
                F.lit(not conflicts).alias("accepted"),
                F.lit(",".join(conflicts)).alias("conflicts"),
                F.count("*").alias("rows_after"),
                F.count_if(F.col("reading_ts").isNull()).alias("null_times_after"),
            )
        )
    return union_all(outcomes)


def merge_into(
    table: SilverTable,
    changes: DataFrame,
    keys: Sequence[str] = METER_KEY,
    *,
    latest_wins: bool = True,
    previous: Mapping[str, str] | None = None,
) -> int:
    """Atomically upsert changes into a table and return the number of changes applied.

    If several changes share a key, the latest is applied; with ``latest_wins=False`` they raise ``AmbiguousMergeError``.
    The ``change_type`` column and the columns named by ``previous`` are populated if the table has them.
    """
    source = materialize(
        merge.get_latest_changes(changes, keys) if latest_wins else changes
    )
    if not latest_wins:
        _raise_if_ambiguous(table, source, keys)
    apply_changes(table, source, keys, previous)
    return source.rows


def apply_changes(
    table: SilverTable,
    source: MaterializedFrame,
    keys: Sequence[str],
    previous: Mapping[str, str] | None = None,
) -> None:
    """Upsert changes that are known to be unambiguous. See ``merge_into``.

    Only the changes are written, except for standard-format tables: their readers cannot merge on read, so they are
    rewritten in full.
    """
    if isinstance(table, MergeOnReadTable):
        table.merge(source, keys, previous)
    else:
        table.rewrite(
            lambda target: merge.upsert(target, source, keys, previous=previous).select(
                *target.columns
            )
        )


def _raise_if_ambiguous(
    table: SilverTable, source: MaterializedFrame, keys: Sequence[str]
) -> None:
    conflicts = materialize(
        merge.find_merge_conflicts(table.read(), source.frame, keys)
    )
    if conflicts.rows:
        raise AmbiguousMergeError(keys, conflicts.frame, conflicts.rows)


def apply_corrections(corrections: DataFrame, lake: Lake) -> int:
    """Merge each meter's latest complete correction into silver and quarantine incomplete corrections."""
    return merge_into(
        lake.silver,
        quarantine_incomplete_readings(corrections, lake.incomplete_corrections),
    )


def build_gold(silver: SilverTable, gold: Table | StandardTable) -> int:
    """Overwrite gold with aggregates computed from the silver table."""
    return gold.overwrite(medallion.to_gold(silver.read()))


def run_lakehouse(readings: DataFrame, corrections: DataFrame, lake: Lake) -> None:
    """Process typed readings through bronze and silver, merge corrections by meter and publish gold."""
    build_silver(
        quarantine_incomplete_readings(readings, lake.incomplete_readings), lake.silver
    )
    verify_schema_enforcement(lake.silver)
    apply_corrections(corrections, lake)
    build_gold(lake.silver, lake.gold)


def promote_passing_batches(
    landed: DataFrame, lake: Lake, gate: QualityGate = QualityGate()
) -> None:
    """Run the quality gate on each batch, quarantine failing batches in full, and build silver and gold from the rest."""
    gate.check_schema(landed)
    verdicts = gate.verdicts(landed, ["batch_id"]).select("batch_id", "verdict")
    flagged = lookup_join(
        landed, verdicts.filter(F.col("verdict") != PASSED), ["batch_id"], "left"
    )
    is_quarantined = F.col("verdict").isNotNull()
    quarantined_count, _ = run_concurrently(
        lake.spark,
        lambda: lake.quarantine.overwrite(flagged.filter(is_quarantined)),
        lambda: build_silver(flagged.filter(~is_quarantined), lake.silver),
    )
    log.info("held back %d rows of failing deliveries", quarantined_count)
    build_gold(lake.silver, lake.gold)
