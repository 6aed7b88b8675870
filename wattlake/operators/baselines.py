"""Per-meter consumption baselines, computed by iterative sigma clipping until no outliers remain.

A meter whose reading count is known to be small is clipped within a single task. The readings of a hot meter stay
distributed across the cluster, and the task only receives the moments of a bounded number of bins. It drops whole
bins for as long as the result is exact. Once a clipping threshold falls inside a bin, another pass applies that
threshold and re-bins the remaining values, with one bin per value in the tails, where the next thresholds will fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import safe_divide
from wattlake.operators.frames import union_all
from wattlake.operators.skew import lookup_join, min_slice_rows
from wattlake.sources.scratch import MaterializedFrame, materialize

_TOLERANCE = 1e-9

# Approximate number of scalar values that take as much space as a typical row.
_VALUES_PER_ROW = 4

# For a meter that has not converged, values further than ``reach`` from the mean still have to be removed.
# Few enough of its values lie outside ``core_low`` and ``core_high`` to be collected individually.
_STATE_SCHEMA = (
    "meter_id string, rounds int, kept long, removed long, mean_kwh double, min_kwh double, max_kwh double, "
    "reach double, core_low double, core_high double"
)


def compute_meter_baselines(readings: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Iteratively drop each meter's values that lie more than ``num_stddevs`` standard deviations from its mean.

    Returns the number of ``rounds`` that removed values, the ``kept`` and ``removed`` counts, and the mean,
    minimum and maximum of the kept values.
    """
    values = materialize(
        readings.select("meter_id", F.col("consumption_kwh").alias("kwh"))
    )
    max_values = _VALUES_PER_ROW * min_slice_rows(readings.sparkSession)
    hot_meters = materialize(
        _initial_clip_state(values.frame).filter(F.col("kept") > max_values)
    )
    non_hot_values = (
        lookup_join(values, hot_meters, ["meter_id"], "left_anti")
        if hot_meters.rows
        else values.frame
    )
    non_hot_meters = non_hot_values.groupBy("meter_id").agg(
        F.lit(0).alias("rounds"),
        F.count("*").alias("readings"),
        F.collect_list("kwh").alias("bins"),
    )
    converged = [_clip_outliers(non_hot_meters, num_stddevs, max_values)]
    if hot_meters.rows:
        values = materialize(lookup_join(values, hot_meters, ["meter_id"], "left_semi"))
    while hot_meters.rows:
        state = materialize(
            _clip_outliers(
                _bin_remaining(values, hot_meters, max_values), num_stddevs, max_values
            )
        ).frame
        converged.append(state.filter(F.col("reach").isNull()))
        hot_meters = materialize(state.filter(F.col("reach").isNotNull()))
    return union_all(converged).drop("reach", "core_low", "core_high")


def _initial_clip_state(values: DataFrame) -> DataFrame:
    return values.groupBy("meter_id").agg(
        F.lit(0).alias("rounds"),
        F.count("*").alias("kept"),
        F.lit(0).alias("removed"),
        F.avg("kwh").alias("mean_kwh"),
        F.min("kwh").alias("min_kwh"),
        F.max("kwh").alias("max_kwh"),
        F.lit(np.inf).alias("reach"),
        F.min("kwh").alias("core_low"),
        F.max("kwh").alias("core_high"),
    )


def _bin_remaining(
    values: MaterializedFrame, state: MaterializedFrame, num_bins: int
) -> DataFrame:
    kwh = F.col("kwh")
    low = F.col("min_kwh")
    high = F.col("max_kwh")
    reading_count = (F.col("kept") + F.col("removed")).alias("readings")
    tail_value = F.when(~kwh.between(F.col("core_low"), F.col("core_high")), kwh)
    return (
        lookup_join(values, state, ["meter_id"])
        .filter(
            kwh.between(low, high) & (F.abs(kwh - F.col("mean_kwh")) <= F.col("reach"))
        )
        .groupBy(
            "meter_id",
            "rounds",
            reading_count,
            F.floor(num_bins * safe_divide(kwh - low, high - low)),
            tail_value,
        )
        .agg(
            F.struct(
                F.count("*"), F.avg(kwh), F.var_pop(kwh), F.min(kwh), F.max(kwh)
            ).alias("bin")
        )
        .groupBy("meter_id", "rounds", "readings")
        .agg(F.collect_list("bin").alias("bins"))
    )


def _clip_outliers(
    meters: DataFrame, num_stddevs: float, max_tail_values: int
) -> DataFrame:
    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _clip_batch(batch, num_stddevs, max_tail_values)
            for batch in batches
            if batch.num_rows
        )

    return meters.mapInArrow(clip_partition, _STATE_SCHEMA)


def _bin_statistics(bins: pa.Array) -> list[np.ndarray]:
    """Return the count, mean, variance, minimum and maximum of each bin. A scalar counts as a single-value bin."""
    if pa.types.is_struct(bins.type):
        return [column.to_numpy() for column in bins.flatten()]
    kwh = bins.to_numpy()
    return [np.ones(len(kwh), dtype=np.int64), kwh, np.zeros(len(kwh)), kwh, kwh]


def _core_lower_bound(
    bin_mins: np.ndarray, counts: np.ndarray, max_tail_values: int
) -> float:
    """Return the highest bin minimum that has at most ``max_tail_values`` values below it."""
    order = np.argsort(bin_mins)
    return bin_mins[order][np.cumsum(counts[order]) - counts[order] <= max_tail_values][
        -1
    ]


def _clip_batch(
    batch: pa.RecordBatch, num_stddevs: float, max_tail_values: int
) -> pa.RecordBatch:
    """Apply sigma clipping to a batch, vectorized across its meters."""
    bins_per_meter = batch["bins"].value_lengths().to_numpy()
    offsets = np.cumsum(bins_per_meter) - bins_per_meter
    counts, bin_means, variances, bin_mins, bin_maxes = _bin_statistics(
        batch["bins"].flatten()
    )
    rounds = batch["rounds"].to_numpy()
    while True:
        kept_counts = np.add.reduceat(counts, offsets)
        mean = np.add.reduceat(counts * bin_means, offsets) / kept_counts
        meter_means = np.repeat(mean, bins_per_meter)
        is_active = counts > 0
        squared_deviations = counts * np.where(
            is_active, variances + (bin_means - meter_means) ** 2, 0
        )
        threshold = (
            num_stddevs
            * np.sqrt(np.add.reduceat(squared_deviations, offsets) / kept_counts)
            + _TOLERANCE
        )
        bin_thresholds = np.repeat(threshold, bins_per_meter)
        has_outliers = is_active & (
            np.maximum(bin_maxes - meter_means, meter_means - bin_mins) > bin_thresholds
        )
        needs_rebinning = np.logical_or.reduceat(
            has_outliers
            & (
                np.maximum(bin_mins - meter_means, meter_means - bin_maxes)
                <= bin_thresholds
            ),
            offsets,
        )
        drop_mask = has_outliers & ~np.repeat(needs_rebinning, bins_per_meter)
        if not drop_mask.any():
            break
        rounds = rounds + np.logical_or.reduceat(drop_mask, offsets)
        counts = np.where(drop_mask, 0, counts)

    core_low, core_high = np.zeros((2, len(bins_per_meter)))
    for meter_idx in np.flatnonzero(needs_rebinning):
        meter_bins = slice(
            offsets[meter_idx], offsets[meter_idx] + bins_per_meter[meter_idx]
        )
        core_low[meter_idx] = _core_lower_bound(
            bin_mins[meter_bins], counts[meter_bins], max_tail_values
        )
        core_high[meter_idx] = -_core_lower_bound(
            -bin_maxes[meter_bins], counts[meter_bins], max_tail_values
        )
    return pa.record_batch(
        {
            "meter_id": batch["meter_id"],
            "rounds": rounds + needs_rebinning,
            "kept": kept_counts,
            "removed": batch["readings"].to_numpy() - kept_counts,
            "mean_kwh": mean,
            "min_kwh": np.minimum.reduceat(
                np.where(is_active, bin_mins, np.inf), offsets
            ),
            "max_kwh": np.maximum.reduceat(
                np.where(is_active, bin_maxes, -np.inf), offsets
            ),
            "reach": pa.array(threshold, mask=~needs_rebinning),
            "core_low": core_low,
            "core_high": core_high,
        }
    )
