from random import Random
from statistics import fmean, pstdev

from tests.support import assert_rows_equal, at, frame
from wattlake.operators import baselines, consumption
from wattlake.schemas import READING_SCHEMA


def reference_sigma_clip(values: list[float]) -> tuple:
    remaining, clip_rounds = values, 0
    while True:
        mean, max_deviation = fmean(remaining), 3 * pstdev(remaining) + 1e-9
        inliers = [value for value in remaining if abs(value - mean) <= max_deviation]
        if len(inliers) == len(remaining):
            return (
                clip_rounds,
                len(remaining),
                len(values) - len(remaining),
                mean,
                min(remaining),
                max(remaining),
            )
        remaining, clip_rounds = inliers, clip_rounds + 1


def test_baselines_match_reference_for_small_and_hot_meters(either):
    rng = Random(5)
    kwh_by_meter = {
        "spiky": [rng.uniform(1, 2) for _ in range(300)] + [10.0, 200.0, 200.0, 9000.0],
        "far from zero": [1e9 + rng.random() for _ in range(200)] + [1e9 + 5],
        "steady": [0.1] * 30,
        "single": [4.0],
    }
    readings = frame(
        either,
        READING_SCHEMA,
        [
            (meter_id, "Hall", kwh, at())
            for meter_id, values in kwh_by_meter.items()
            for kwh in values
        ],
    )
    assert_rows_equal(
        baselines.compute_meter_baselines(readings),
        [
            (meter_id, *reference_sigma_clip(values))
            for meter_id, values in kwh_by_meter.items()
        ],
    )


def test_gap_must_exceed_three_times_lower_median_interval(spark):
    timestamps = [at(0), at(1), at(2), at(5), at(8, micros=1)]
    gaps = consumption.reading_gaps(
        frame(
            spark,
            READING_SCHEMA,
            [("M1", "Hall", 1.0, timestamp) for timestamp in timestamps],
        )
    )
    assert_rows_equal(
        gaps, [("M1", timestamps[3], timestamps[4], 3600.0, 10800.000001)]
    )


def test_building_history_for_hot_meter_with_frequent_moves(cramped):
    rows = [("M1", f"Hall {hour // 3 % 2}", 1.0, at(hour)) for hour in range(240)]
    expected = [
        (
            "M1",
            n + 1,
            f"Hall {n % 2}",
            at(3 * n),
            at(3 * n + 3) if n < 79 else None,
            3,
            3.0,
        )
        for n in range(80)
    ]
    assert_rows_equal(
        consumption.compute_building_history(frame(cramped, READING_SCHEMA, rows)),
        expected,
    )
