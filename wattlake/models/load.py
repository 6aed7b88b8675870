"""Consumption forecasting, anomaly detection and load profiling for meters and buildings, based on clean readings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.times import hour_of_day, utc_date
from wattlake.models.kmeans import fit_clusters
from wattlake.operators.consumption import reading_day
from wattlake.operators.skew import lookup_join
from wattlake.sources.scratch import materialize

DAY_BLOCKS = ("night", "morning", "afternoon", "evening")

# (grouping columns, prior weight) for each effect on a meter's log consumption, fitted in order on the residuals of
# the previous effects. The prior weight is a pseudo-count that shrinks sparse hours toward the coarser estimate.
_EFFECTS = (
    ((), 0.0),
    (("weekend",), 1.0),
    (("hour",), 0.5),
    (("weekend", "hour"), 2.0),
)
_MAX_LOG_KWH = 700.0
# Scale factor for the weighted median, which requires integer weights.
_FULL_WEIGHT = 1_000_000


def _is_weekend_day(day: Column) -> Column:
    return F.weekday(day) >= 5


def forecast_buildings(
    readings: DataFrame,
    cutoff: date,
    horizon: int = 7,
    half_life_days: float = 14,
    active_days: int = 3,
) -> DataFrame:
    """Forecast each building's daily total for ``horizon`` days from ``cutoff``, using only earlier readings.

    Meters are added, retired and moved, so building-level history is unreliable. Instead, the forecast sums each
    meter's weighted median weekday or weekend total, over the meters that last reported from the building within
    ``active_days`` of the cutoff. Daily weights halve every ``half_life_days`` but never reach 0. A building with no
    active meter falls back to ``baseline_kwh``, its historical daily mean. ``actual_kwh`` is included for evaluation.
    """
    day, kwh = F.col("reading_day"), F.col("kwh")
    totals = materialize(
        readings.groupBy("meter_id", "building", reading_day()).agg(
            F.sum("consumption_kwh").alias("kwh"), F.max("reading_ts").alias("last_ts")
        )
    ).frame

    latest_building = F.max_by("building", "last_ts").alias("building")
    weight = 1 + F.floor(
        _FULL_WEIGHT
        * F.pow(F.lit(0.5), F.datediff(F.lit(cutoff), day) / half_life_days)
    )
    meter_medians = (
        totals.filter(day < cutoff)
        .groupBy("meter_id", day)
        .agg(
            F.sum(kwh).alias("kwh"), latest_building, F.max("last_ts").alias("last_ts")
        )
        .groupBy("meter_id")
        .agg(
            F.percentile(F.when(~_is_weekend_day(day), kwh), 0.5, weight).alias(
                "weekday"
            ),
            F.percentile(F.when(_is_weekend_day(day), kwh), 0.5, weight).alias(
                "weekend"
            ),
            latest_building,
            F.max(day).alias("last_day"),
        )
    )
    building_estimates = (
        meter_medians.filter(F.col("last_day") >= cutoff - timedelta(active_days))
        .groupBy("building")
        .agg(
            F.sum(F.coalesce("weekday", "weekend")).alias("weekday"),
            F.sum(F.coalesce("weekend", "weekday")).alias("weekend"),
        )
    )

    daily_actuals = totals.groupBy("building", day).agg(F.sum(kwh).alias("actual_kwh"))
    baselines = (
        daily_actuals.filter(day < cutoff)
        .groupBy("building")
        .agg(F.avg("actual_kwh").alias("baseline_kwh"))
    )
    forecast = F.when(_is_weekend_day(day), F.col("weekend")).otherwise(
        F.col("weekday")
    )
    return (
        baselines.join(building_estimates, "building", "left")
        .withColumn(
            "reading_day",
            F.explode(F.lit([cutoff + timedelta(offset) for offset in range(horizon)])),
        )
        .join(daily_actuals.filter(day >= cutoff), ["building", "reading_day"], "left")
        .select(
            "building",
            day.alias("forecast_day"),
            "actual_kwh",
            "baseline_kwh",
            F.coalesce(forecast, "baseline_kwh").alias("forecast_kwh"),
        )
    )


def _hour_slot() -> Column:
    """Return the reading's hour slot: 0 to 23 on weekdays, 24 to 47 on weekends."""
    reading_ts = F.col("reading_ts")
    return hour_of_day(reading_ts) + 24 * _is_weekend_day(utc_date(reading_ts)).cast(
        "int"
    )


def fit_consumption_baseline(history: DataFrame) -> DataFrame:
    """Fit each meter's mean reading (``baseline_kwh``) and expected reading per weekday and weekend hour (``usual``).

    The model is additive in log space, which limits the influence of spikes in the history. The window functions
    process exactly 48 rows per meter, regardless of how many readings it has.
    """
    slot_stats = history.groupBy("meter_id", _hour_slot().alias("slot")).agg(
        F.count("*").alias("n"),
        F.avg(F.log("consumption_kwh")).alias("level"),
        F.sum("consumption_kwh").alias("kwh"),
    )
    meter_stats = slot_stats.groupBy("meter_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("slot", F.struct("n", "level")))
        ).alias("seen"),
        (F.sum("kwh") / F.sum("n")).alias("baseline_kwh"),
    )
    slot = F.col("slot")
    n = F.col("seen.n")
    fitted = F.col("fitted")
    slots = meter_stats.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(47)))
    ).withColumns(
        {
            "seen": F.try_element_at("seen", slot),
            "weekend": slot >= 24,
            "hour": slot % 24,
            "fitted": F.lit(0.0),
        }
    )
    for group_cols, prior_weight in _EFFECTS:
        window = Window.partitionBy("meter_id", *group_cols)
        effect = F.sum(n * (F.col("seen.level") - fitted)).over(window) / (
            F.sum(n).over(window) + prior_weight
        )
        slots = slots.withColumn("fitted", fitted + F.coalesce(effect, F.lit(0.0)))
    expected_kwh = F.exp(
        F.least(F.greatest(fitted, F.lit(-_MAX_LOG_KWH)), F.lit(_MAX_LOG_KWH))
    ).alias("kwh")
    return slots.groupBy("meter_id", "baseline_kwh").agg(
        F.sort_array(F.collect_list(F.struct(slot, expected_kwh)))["kwh"].alias("usual")
    )


def flag_anomalies(
    readings: DataFrame, baselines: DataFrame, factor: float = 3.0
) -> DataFrame:
    """Flag readings above ``factor`` times the value expected by ``fit_consumption_baseline``; drop unknown meters."""
    expected = F.get("usual", _hour_slot())
    return lookup_join(readings, baselines, ["meter_id"]).select(
        "seq",
        "meter_id",
        "reading_ts",
        "consumption_kwh",
        "baseline_kwh",
        expected.alias("expected_kwh"),
        (F.col("consumption_kwh") > factor * expected).alias("is_anomaly"),
    )


def compute_load_profiles(readings: DataFrame) -> DataFrame:
    """Return the mean reading per six-hour block, normalized to sum to 1, for meters with data in all four blocks."""
    block = F.floor(hour_of_day(F.col("reading_ts")) / 6)
    kwh = F.col("consumption_kwh")
    means = readings.groupBy("meter_id").agg(
        *(
            F.avg(F.when(block == index, kwh)).alias(name)
            for index, name in enumerate(DAY_BLOCKS)
        )
    )
    total = sum(F.col(name) for name in DAY_BLOCKS)
    return means.dropna().select(
        "meter_id", *((F.col(name) / total).alias(name) for name in DAY_BLOCKS)
    )


def cluster_load_profiles(readings: DataFrame, k: int = 5) -> DataFrame:
    """Return ``compute_load_profiles`` with a ``cluster_no`` that groups meters by load shape, regardless of scale."""
    profiles = materialize(compute_load_profiles(readings)).frame
    features = F.array(*DAY_BLOCKS)
    return profiles.withColumn(
        "cluster_no", fit_clusters(profiles, features, k).assign(features)["cluster"]
    )
