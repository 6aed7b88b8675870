"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task. Here, hot groups are range-partitioned into slices by sort
order, the window runs within each slice, and one summary row per slice carries state across slice boundaries. The
results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattlake.operators.skew import SkewProfile, detect_skew
from wattlake.sources.scratch import (
    MaterializedFrame,
    FrameLike,
    as_dataframe,
    materialize,
)

Order = Sequence[str | Column]

_SAMPLES_PER_BOUNDARY = 32
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice and then combined.

    ``within`` evaluates the function over one slice. ``summary`` aggregates a slice, given its sort key column.
    ``across`` applies a window over the slice summaries, and ``combine`` merges the results of ``within`` and ``across``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def previous_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value among the preceding rows of the group."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the next row of the group, like ``lead``. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum over the whole group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda slice_sum, group_total: F.coalesce(group_total, slice_sum),
    )


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum over the preceding rows of the group."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.greatest,
    )


def group_min(value: Column) -> SlicedWindowFunction:
    """Return the minimum over the whole group."""
    return SlicedWindowFunction(
        within=lambda window: F.min(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: F.min(value),
        across=lambda summary, window: F.min(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=F.least,
    )


def with_window_columns(
    df: FrameLike,
    skew_profile: SkewProfile,
    order: Order,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, evaluated per group in ascending ``order``.

    The first sort key must not be null.
    """
    if not skew_profile.hot:
        window = Window.partitionBy(
            *(skew_profile.keys or [skew_profile.key_hash()])
        ).orderBy(*order)
        return as_dataframe(df).withColumns(
            {name: func.within(window) for name, func in window_funcs.items()}
        )

    materialized_df = materialize(df).frame
    sliced = _slice_hot_groups(materialized_df, skew_profile, order)
    slice_key = ["_hash", "_slice", *skew_profile.keys]
    summaries = (
        sliced.filter("_is_hot")
        .groupBy(*slice_key)
        .agg(
            *(
                func.summary(F.col("_position")).alias(name)
                for name, func in window_funcs.items()
            )
        )
    )
    cross_slice_window = Window.partitionBy("_hash", *skew_profile.keys).orderBy(
        "_slice"
    )
    cross_slice_values = F.struct(
        *(
            func.across(F.col(name), cross_slice_window).alias(name)
            for name, func in window_funcs.items()
        )
    )
    # Wrap the keys in a struct to make the join below null-safe.
    slice_id = F.struct(*slice_key).alias("_slice_id")
    cross_slice_results = materialize(
        summaries.select(slice_id, cross_slice_values.alias("_carried"))
    )

    window = Window.partitionBy(*slice_key).orderBy(*order)
    per_slice_cols = [
        func.within(window).alias(name) for name, func in window_funcs.items()
    ]
    per_slice_results = sliced.select(
        *materialized_df.columns, "_hash", "_slice", *per_slice_cols
    ).select("*", slice_id)
    return per_slice_results.join(
        cross_slice_results.for_join(), "_slice_id", "left"
    ).select(
        *materialized_df.columns,
        *(
            func.combine(F.col(name), F.col("_carried")[name]).alias(name)
            for name, func in window_funcs.items()
        ),
    )


def _slice_hot_groups(
    df: DataFrame, skew_profile: SkewProfile, order: Order
) -> DataFrame:
    """Range-partition each hot group into numbered slices using sampled boundaries. Other groups get one slice."""
    sort_cols = [F.col(key) if isinstance(key, str) else key for key in order]
    sort_key = (
        sort_cols[0]
        if len(sort_cols) == 1
        else F.struct(*(key.alias(f"by{i}") for i, key in enumerate(sort_cols)))
    )
    keyed = df.withColumns({"_position": sort_key, "_hash": skew_profile.key_hash()})

    step = min(_SAMPLES_PER_BOUNDARY, skew_profile.slice_rows)
    sample = keyed.filter(F.col("_hash").isin(list(skew_profile.hot))).sample(
        step / skew_profile.slice_rows, seed=2
    )
    numbered = sample.withColumn(
        "_number", F.row_number().over(Window.partitionBy("_hash").orderBy("_position"))
    )
    max_boundaries = 2 * max(skew_profile.hot.values())
    is_boundary = (F.col("_number") % step == 0) & (
        F.col("_number") <= step * max_boundaries
    )
    boundaries = materialize(
        numbered.filter(is_boundary)
        .groupBy("_hash")
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )

    sliced = keyed.join(boundaries.for_join(), "_hash", "left").withColumn(
        "_slice", F.lit(0)
    )
    # Binary search for the number of boundaries at or before the row, with one iteration per projection.
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reaches_boundary = F.get("_cuts", candidate_slice - 1) <= F.col("_position")
        sliced = sliced.withColumn(
            "_slice",
            F.when(reaches_boundary, candidate_slice).otherwise(F.col("_slice")),
        )
    return sliced.withColumn("_is_hot", F.col("_cuts").isNotNull()).drop("_cuts")


def assign_range_slices(
    materialized: MaterializedFrame,
    skew_profile: SkewProfile,
    order: Order,
    output_col: str,
) -> DataFrame:
    """Add a slice number that range-partitions each group by ``order`` into slices small enough for one task."""
    if not skew_profile.hot:
        return materialized.frame.withColumn(output_col, F.lit(0))
    return _slice_hot_groups(materialized.frame, skew_profile, order).select(
        *materialized.frame.columns, F.col("_slice").alias(output_col)
    )


def with_row_number(
    df: FrameLike, skew_profile: SkewProfile, order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending ``order``."""
    return with_window_columns(
        df, skew_profile, order, **{output_col: running_sum(F.lit(1))}
    ).withColumn(output_col, F.col(output_col).cast("int"))


def top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group with their rank. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``. Null keys compare equal."""
    return top_k(df, keys, order, 1, "_place").drop("_place")


def compute_median_bounds(
    df: DataFrame, skew_profile: SkewProfile, value_col: str
) -> DataFrame:
    """Compute the exact lower and upper median of each group's non-null values.

    They are returned as ``lower_middle`` and ``upper_middle``, and are equal when the count is odd.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*skew_profile.keys, value_col)
        .agg(F.count("*").alias("_n"))
    )
    if skew_profile.hot:
        histogram = materialize(histogram)
        skew_profile = detect_skew(histogram, skew_profile.keys)
    cumulative = with_window_columns(
        histogram,
        skew_profile,
        [value_col],
        _so_far=running_sum(F.col("_n")),
        _all=group_sum(F.col("_n")),
    )
    midpoint_offset = 2 * F.col("_so_far") - F.col("_all")
    return cumulative.groupBy(*skew_profile.keys).agg(
        F.min(F.when(midpoint_offset >= 0, F.col(value_col))).alias("lower_middle"),
        F.min(F.when(midpoint_offset > 0, F.col(value_col))).alias("upper_middle"),
    )
