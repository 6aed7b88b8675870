"""Upserts with SQL ``MERGE`` semantics, implemented as joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.operators.ordered import (
    first_per_key,
    group_min,
    preceding_max,
    with_window_columns,
)
from wattlake.operators.skew import SkewProfile, detect_skew, salted_join
from wattlake.sources.scratch import MaterializedFrame, FrameLike, materialize

UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"

# Columns that ``replay_changes`` uses to order rows and changes.
ARRIVED = "_arrived"
ISSUED = "_issued"
PRIORITY = "_priority"


def _has_non_null_keys(keys: Sequence[str]) -> Column:
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the latest change per key by the unique ``order`` column. Changes with a null in the key are all kept."""
    with_null_key_id = changes.withColumn(
        "_alone", F.when(~_has_non_null_keys(keys), F.col(order))
    )
    return first_per_key(with_null_key_id, [*keys, "_alone"], [F.desc(order)]).drop(
        "_alone"
    )


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Find the keys that make a merge ambiguous because multiple source rows match at least one target row."""
    source_counts = source.groupBy(*keys).agg(
        F.count("*").alias("source_rows"),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
    )
    target_counts = target.groupBy(*keys).agg(F.count("*").alias("target_rows"))
    conflicts = source_counts.filter(F.col("source_rows") > 1).join(
        target_counts, list(keys)
    )
    return conflicts.select(
        *keys, "source_rows", "target_rows", f"first_{order}", f"last_{order}"
    )


def upsert(
    target: DataFrame,
    source: FrameLike,
    keys: Sequence[str],
    *,
    preserve_cols: Sequence[str] = ("seq",),
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the result with each row's ``change_type``.

    The inputs must have no merge conflicts (see ``find_merge_conflicts``). A source row updates every target row it
    matches, overwriting all shared columns except ``keys`` and ``preserve_cols``, even with nulls. Unmatched source
    rows are inserted. Null keys never match. ``previous`` maps target columns to output columns that hold the
    pre-update values of updated rows.

    A small source is broadcast to avoid shuffling the target; a large source uses a salted join.
    """
    source = materialize(source)
    shared_cols = [
        column for column in target.columns if column in source.frame.columns
    ]
    update_cols = [
        column for column in shared_cols if column not in (*keys, *preserve_cols)
    ]
    keyed_source = source.frame.filter(_has_non_null_keys(keys))
    updates = keyed_source.select(*keys, F.struct(*update_cols).alias("_new"))

    if source.is_small:
        joined = target.join(source.for_join(updates), list(keys), "left")
        existing_keys = (
            target.select(*keys)
            .join(source.for_join(keyed_source.select(*keys)), list(keys), "left_semi")
            .distinct()
        )
        unmatched = source.frame.join(
            source.for_join(existing_keys), list(keys), "left_anti"
        )
    else:
        joined = salted_join(target, updates, detect_skew(target, keys), "left")
        unmatched = salted_join(
            source.frame,
            target.select(*keys).distinct(),
            detect_skew(source, keys),
            "left_anti",
        )

    updated = _apply_matched_updates(joined, update_cols, previous or {}, F.lit(KEPT))
    inserted = unmatched.select(*shared_cols).withColumn("change_type", F.lit(INSERTED))
    output_cols = dict.fromkeys(
        [*target.columns, "change_type", *(previous or {}).values()]
    )
    return updated.select(*output_cols).unionByName(inserted, allowMissingColumns=True)


def replay_changes(
    target: DataFrame,
    changes: MaterializedFrame,
    keys: Sequence[str],
    *,
    preserve_cols: Sequence[str] = ("seq",),
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the result of a series of ``upsert`` calls interleaved with row arrivals, using a single join.

    Each row is updated by the highest-``PRIORITY`` change for its key with ``ISSUED`` at or after the row's
    ``ARRIVED``. If no row had arrived by a key's first change, that change is inserted and can itself be updated by
    subsequent changes.
    """
    shared_cols = [
        column for column in target.columns if column in changes.frame.columns
    ]
    update_cols = [
        column for column in shared_cols if column not in (*keys, *preserve_cols)
    ]
    issued = F.col(ISSUED)
    priority = F.col(PRIORITY)
    arrived = F.col(ARRIVED)
    replay_order = F.struct(issued, -priority)
    windowed_changes = with_window_columns(
        changes,
        detect_skew(changes, keys),
        [-priority],
        _covered=preceding_max(issued),
        _first_turn=group_min(replay_order),
    )

    arrivals = target.select(*keys, ARRIVED)
    if changes.is_small:
        arrivals = arrivals.join(
            changes.for_join(changes.frame.select(*keys)), list(keys), "left_semi"
        )
    first_arrivals = arrivals.groupBy(*keys).agg(F.min(ARRIVED).alias(ARRIVED))
    insert_candidates = windowed_changes.filter(
        ~_has_non_null_keys(keys) | (replay_order == F.col("_first_turn"))
    )
    unmatched = salted_join(
        insert_candidates,
        changes.for_join(first_arrivals),
        SkewProfile(keys),
        "left_anti",
        where=arrived <= issued,
    )
    inserted = unmatched.select(
        *shared_cols, issued.alias(ARRIVED), priority.alias("_own_priority")
    )
    target_with_inserts = target.unionByName(inserted, allowMissingColumns=True)

    # A change applies only to rows that arrived after every higher-priority change for the key was issued.
    covered_until = F.col("_covered")
    insert_priority = F.col("_own_priority")
    updates = windowed_changes.filter(
        _has_non_null_keys(keys) & (covered_until.isNull() | (covered_until < issued))
    )
    updates = updates.select(
        *keys, covered_until, issued, priority, F.struct(*update_cols).alias("_new")
    )
    join_condition = (
        (covered_until.isNull() | (covered_until < arrived))
        & (arrived <= issued)
        & ~insert_priority.eqNullSafe(priority)
    )
    skew_profile = SkewProfile(keys) if changes.is_small else detect_skew(target, keys)
    joined = salted_join(
        target_with_inserts,
        changes.for_join(updates),
        skew_profile,
        "left",
        where=join_condition,
    )
    merged = _apply_matched_updates(
        joined,
        update_cols,
        previous or {},
        F.when(insert_priority.isNull(), KEPT).otherwise(INSERTED),
    )
    return merged.select(
        *dict.fromkeys([*target.columns, "change_type", *(previous or {}).values()])
    )


def _apply_matched_updates(
    joined: DataFrame,
    update_cols: Sequence[str],
    previous: Mapping[str, str],
    default_change_type: Column,
) -> DataFrame:
    is_matched = F.col("_new").isNotNull()
    return joined.withColumns(
        {
            **{
                column: F.when(is_matched, F.col("_new")[column]).otherwise(
                    F.col(column)
                )
                for column in update_cols
            },
            **{
                name: F.when(is_matched, F.col(column))
                for column, name in previous.items()
            },
            "change_type": F.when(is_matched, UPDATED).otherwise(default_change_type),
        }
    )
