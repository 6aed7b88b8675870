"""Recover dead-letter records using earlier valid readings from the same meter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.ordered import with_window_columns, previous_non_null
from wattlake.operators.skew import detect_skew
from wattlake.operators.validation import ERROR_SEPARATOR, validate
from wattlake.sources.scratch import materialize

# ``seq`` is unique only within one load, so the key also includes the payload.
DEAD_LETTER_KEY = ("seq", "data")


def recover_buildings(dead_letters: DataFrame, valid_readings: DataFrame) -> DataFrame:
    """Forward-fill ``building`` from the meter's previous valid reading for dead letters with no other error.

    Records are ordered by load time (``broker_ts`` for readings, ``failed_at`` for dead letters), then by ``seq``.
    Returns one row per distinct dead letter, with its ``errors`` and a ``recovered`` flag. Recovered rows also have
    the complete reading and ``donor_seq``, the ``seq`` of the reading that supplied the building.
    """
    deduplicated = dead_letters.groupBy(*DEAD_LETTER_KEY).agg(
        F.min("failed_at").alias("failed_at")
    )
    validated = materialize(
        validate(deduplicated, "data")
        .drop("building")
        .withColumn("letter", F.monotonically_increasing_id())
    ).frame
    only_building_error = F.col("errors").startswith("building:") & ~F.col(
        "errors"
    ).contains(ERROR_SEPARATOR)
    candidates = validated.filter(only_building_error).select(
        "meter_id", F.col("failed_at").alias("broker_ts"), "seq", "letter"
    )
    donors = valid_readings.select(
        "meter_id", "broker_ts", "seq", F.struct("seq", "building").alias("offer")
    )

    timeline = materialize(donors.unionByName(candidates, allowMissingColumns=True))
    meter_skew = detect_skew(timeline, ["meter_id"])
    filled = with_window_columns(
        timeline,
        meter_skew,
        ["broker_ts", "seq"],
        donor=previous_non_null(F.col("offer")),
    )
    donor_lookup = filled.filter(F.col("offer").isNull()).select("letter", "donor")

    is_recovered = F.col("donor").isNotNull()
    return validated.join(donor_lookup, "letter", "left").select(
        *DEAD_LETTER_KEY,
        "failed_at",
        "errors",
        is_recovered.alias("recovered"),
        F.col("donor.seq").alias("donor_seq"),
        F.when(is_recovered, F.col("meter_id")).alias("meter_id"),
        F.col("donor.building").alias("building"),
        F.when(is_recovered, F.col("consumption_kwh")).alias("consumption_kwh"),
        F.when(is_recovered, F.col("reading_ts")).alias("reading_ts"),
    )
