"""Consumption metrics for buildings and meters, computed from clean readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.times import SECOND, micros_between, utc_date
from wattlake.operators.medallion import to_hourly
from wattlake.operators.ordered import (
    assign_range_slices,
    with_window_columns,
    compute_median_bounds,
    next_value,
    running_sum,
)
from wattlake.operators.skew import SkewProfile, detect_skew, lookup_join
from wattlake.sources.scratch import MaterializedFrame, materialize


def reading_day() -> Column:
    """Return the UTC date on which a reading was measured."""
    return utc_date(F.col("reading_ts")).alias("reading_day")


def compute_daily_consumption(readings: DataFrame) -> DataFrame:
    """Compute each building's daily consumption, its rolling 7-day total and its share of the day's overall total."""
    daily = materialize(
        readings.groupBy("building", reading_day()).agg(
            F.count("*").alias("readings"),
            F.count_distinct("meter_id").alias("meters"),
            F.sum("consumption_kwh").alias("total_kwh"),
        )
    )
    day_totals = daily.frame.groupBy("reading_day").agg(
        F.sum("total_kwh").alias("day_kwh")
    )
    # There is one row per building and date, so the number of dates bounds the size of each window partition.
    trailing_week = (
        Window.partitionBy("building")
        .orderBy(F.unix_date("reading_day"))
        .rangeBetween(-6, 0)
    )
    return lookup_join(daily, day_totals, ["reading_day"]).select(
        *daily.frame.columns,
        F.sum("total_kwh").over(trailing_week).alias("week_kwh"),
        (F.col("total_kwh") / F.col("day_kwh")).alias("share_of_day"),
    )


def find_peak_hours(readings: DataFrame) -> DataFrame:
    """Return each building's peak hour and mean hourly consumption. Ties go to the earliest hour."""
    sort_key = F.struct(
        (-F.round("total_kwh", 6)).alias("order"), "hour_start", "total_kwh"
    )
    buildings = (
        to_hourly(readings)
        .groupBy("building")
        .agg(
            F.min(sort_key).alias("peak"),
            F.count("*").alias("active_hours"),
            F.avg("total_kwh").alias("mean_hour_kwh"),
        )
    )
    peak_columns = [
        F.col("peak.hour_start").alias("peak_hour"),
        F.col("peak.total_kwh").alias("peak_kwh"),
    ]
    return buildings.select("building", *peak_columns, "active_hours", "mean_hour_kwh")


def compute_consumption_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quantiles of each building's readings, with relative rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "consumption_kwh", [percentile / 100 for percentile in percentiles], accuracy
    )
    buildings = readings.groupBy("building").agg(
        F.count("*").alias("readings"), estimates.alias("estimates")
    )
    quantile_columns = [
        F.col("estimates")[i].alias(f"p{percentile}_kwh")
        for i, percentile in enumerate(percentiles)
    ]
    return buildings.select("building", "readings", *quantile_columns)


def reading_gaps(readings: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps between a meter's consecutive readings that exceed ``factor`` times its median interval."""
    timestamps = materialize(
        readings.select("meter_id", F.col("reading_ts").alias("gap_start"))
    )
    skew = detect_skew(timestamps, ["meter_id"])
    with_next = with_window_columns(
        timestamps, skew, ["gap_start"], gap_end=next_value(F.col("gap_start"))
    )
    intervals = with_next.withColumn(
        "micros", micros_between(F.col("gap_start"), F.col("gap_end"))
    ).dropna()
    if skew.hot:
        intervals = materialize(intervals).frame
        with_median = lookup_join(
            intervals, compute_median_bounds(intervals, skew, "micros"), ["meter_id"]
        )
    else:
        with_median = intervals.join(
            compute_median_bounds(intervals, skew, "micros"), "meter_id"
        )
    return with_median.filter(F.col("micros") > factor * F.col("lower_middle")).select(
        "meter_id",
        "gap_start",
        "gap_end",
        (F.col("lower_middle") / SECOND).alias("usual_seconds"),
        (F.col("micros") / SECOND).alias("gap_seconds"),
    )


def compute_building_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each meter's building.

    Intervals are numbered chronologically, and each ends where the next begins.
    """
    per_reading = readings.select(
        "meter_id", "building", "reading_ts", F.lit(1), "consumption_kwh"
    )
    intervals = materialize(
        per_reading.toDF("meter_id", "building", "valid_from", "readings", "total_kwh")
    )
    skew = detect_skew(intervals, ["meter_id"])
    if skew.hot:
        intervals = materialize(_merge_intervals_within_slices(intervals, skew))
        skew = detect_skew(intervals, ["meter_id"])

    with_next = with_window_columns(
        intervals,
        skew,
        ["valid_from"],
        after=next_value(F.struct("building", "valid_from")),
    )
    moved_at = F.when(
        F.col("after.building") != F.col("building"), F.col("after.valid_from")
    )
    with_moved_at = with_next.withColumn("moved_at", moved_at).drop("after")
    is_interval_end = F.col("moved_at").isNotNull().cast("int")
    numbered = with_window_columns(
        with_moved_at, skew, ["valid_from"], spells_ended=running_sum(is_interval_end)
    )
    interval_no = (
        (F.col("spells_ended") - is_interval_end + 1).cast("int").alias("spell_no")
    )
    valid_from, *totals = _interval_aggregates()
    return numbered.groupBy("meter_id", interval_no, "building").agg(
        valid_from, F.max("moved_at").alias("valid_to"), *totals
    )


def _interval_aggregates() -> list[Column]:
    return [
        F.min("valid_from").alias("valid_from"),
        *(F.sum(name).alias(name) for name in ("readings", "total_kwh")),
    ]


def _merge_intervals_within_slices(
    intervals: MaterializedFrame, skew: SkewProfile
) -> DataFrame:
    """Merge consecutive same-building intervals within each slice, reducing a hot meter to a few rows."""
    window = Window.partitionBy("meter_id", "slice_no").orderBy("valid_from")
    return (
        assign_range_slices(intervals, skew, ["valid_from"], "slice_no")
        .withColumn("moved", F.col("building") != F.lag("building").over(window))
        .withColumn(
            "moves",
            F.count_if("moved").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("meter_id", "slice_no", "moves", "building")
        .agg(*_interval_aggregates())
        .drop("slice_no", "moves")
    )
