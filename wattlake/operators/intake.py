"""Ingestion reports: volume, rejections, arrival delay, duplicates and reconciliation between layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import floor_div
from wattlake.functions.times import HOUR, micros_between, utc_date
from wattlake.operators import rules
from wattlake.operators.frames import union_all
from wattlake.operators.medallion import select_reading_columns, first_copies
from wattlake.operators.ordered import (
    group_sum,
    with_window_columns,
    with_row_number,
    running_sum,
)
from wattlake.operators.skew import (
    SkewProfile,
    detect_skew,
    lookup_join,
    min_slice_rows,
)
from wattlake.operators.validation import ERROR_SEPARATOR
from wattlake.schemas import READING_KEY
from wattlake.sources.scratch import materialize


def _combine_counts(key: str, *count_dfs: DataFrame) -> DataFrame:
    """Combine aggregates into one row per ``key``, filling in 0 where an input has no row for that key."""
    unioned = union_all(count_dfs)
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in unioned.columns
        if name != key
    ]
    return unioned.groupBy(key).agg(*sums)


def _arrival_day(timestamp_col: str) -> Column:
    return utc_date(F.col(timestamp_col)).alias("arrival_day")


def take_first_messages(
    messages: DataFrame,
    max_messages: int | None = None,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the first ``max_messages`` messages by ``order``, numbered as ``message_no``. 0 or None means no limit."""
    if max_messages and max_messages <= min_slice_rows(messages.sparkSession):
        numbered = with_row_number(
            messages.orderBy(*order).limit(max_messages),
            SkewProfile([]),
            order,
            "message_no",
        )
    else:
        numbered = with_row_number(
            messages, detect_skew(messages, []), order, "message_no"
        )
        numbered = (
            numbered.filter(F.col("message_no") <= max_messages)
            if max_messages
            else numbered
        )
    return numbered.select("message_no", *messages.columns)


def compute_daily_counts(validated: DataFrame, messages: DataFrame) -> DataFrame:
    """Count accepted and rejected feed records and consumed messages per arrival day."""
    is_valid = F.col("errors") == ""
    counts = _combine_counts(
        "arrival_day",
        validated.groupBy(_arrival_day("received_at")).agg(
            F.count_if(is_valid).alias("accepted"),
            F.count_if(~is_valid).alias("rejected"),
        ),
        messages.groupBy(_arrival_day("broker_ts")).agg(F.count("*").alias("consumed")),
    )
    return counts.withColumn(
        "reject_share", F.try_divide("rejected", F.col("accepted") + F.col("rejected"))
    )


def count_reject_reasons(validated: DataFrame) -> DataFrame:
    """Count records per arrival day and error code, with the ``seq`` of the first occurrence."""
    error_counts = validated.groupBy(_arrival_day("received_at"), "errors").agg(
        F.count("*").alias("records"), F.min("seq").alias("first_seq")
    )
    # Skip skew detection: a day has one row per combination of error codes, and the contract allows only a few hundred.
    with_totals = with_window_columns(
        error_counts,
        SkewProfile(["arrival_day"]),
        ["errors"],
        day_total=group_sum(F.col("records")),
    )
    return (
        with_totals.filter(F.col("errors") != "")
        .withColumn("error_code", F.explode(F.split("errors", ERROR_SEPARATOR)))
        .groupBy("arrival_day", "error_code")
        .agg(
            F.sum("records").alias("records"),
            (F.sum("records") / F.max("day_total")).alias("share_of_day"),
            F.min("first_seq").alias("first_seq"),
        )
    )


def compare_rule_sets(readings: DataFrame) -> DataFrame:
    """Count rows by their pass/fail results for the contract, bronze, silver and quality gate rule sets."""
    rule_sets = {
        "contract": rules.CONTRACT_RULES,
        "bronze": rules.BRONZE_RULES,
        "silver": rules.SILVER_RULES,
        "gate": rules.GATE_RULES,
    }
    pass_flags = [
        rule_set.passes().alias(f"{layer}_ok") for layer, rule_set in rule_sets.items()
    ]
    return readings.groupBy(*pass_flags).agg(
        F.count("*").alias("row_count"), F.min("seq").alias("first_seq")
    )


def compute_delay_profile(landed: DataFrame) -> DataFrame:
    """Count arrivals and resends by whole hours of delay, with the cumulative share of all arrivals."""
    delay_hours = floor_div(
        micros_between(F.col("reading_ts"), F.col("ingested_at")), HOUR
    )
    with_delay = landed.filter(F.col("reading_ts").isNotNull()).select(
        "seq", *READING_KEY, delay_hours.alias("delay_hours")
    )
    # Every arrival after a reading's first is a resend, so subtracting the two counts avoids a join.
    histogram = materialize(
        _combine_counts(
            "delay_hours",
            with_delay.select("seq", "delay_hours")
            .distinct()
            .groupBy("delay_hours")
            .agg(F.count("*").alias("arrivals")),
            first_copies(with_delay)
            .groupBy("delay_hours")
            .agg(F.count("*").alias("firsts")),
        )
    )
    arrivals = F.col("arrivals")
    cumulative = with_window_columns(
        histogram,
        detect_skew(histogram, []),
        ["delay_hours"],
        so_far=running_sum(arrivals),
        overall=group_sum(arrivals),
    )
    return cumulative.select(
        "delay_hours",
        "arrivals",
        (arrivals - F.col("firsts")).alias("resends"),
        (F.col("so_far") / F.col("overall")).alias("cumulative_share"),
    )


def find_conflicting_duplicates(landed: DataFrame) -> DataFrame:
    """Find readings delivered with conflicting values, with the ``seq`` and kWh of the first and last delivery."""
    resent_keys = (
        landed.groupBy(*READING_KEY)
        .agg((F.min("seq") < F.max("seq")).alias("is_resent"))
        .filter("is_resent")
    )
    versions = (
        lookup_join(
            select_reading_columns(landed), resent_keys, READING_KEY, "left_semi"
        )
        .groupBy(*READING_KEY, "building", "consumption_kwh")
        .agg(
            F.count_distinct("seq").alias("deliveries"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
    )
    per_reading = versions.groupBy("meter_id", "reading_ts").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_seq"),
        F.max("last").alias("last_seq"),
        F.min_by("consumption_kwh", "first").alias("first_kwh"),
        F.max_by("consumption_kwh", "last").alias("last_kwh"),
    )
    return per_reading.filter(F.col("versions") > 1)


def reconcile_layers(landed: DataFrame) -> DataFrame:
    """Reconcile daily landed rows by outcome: redelivered, superseded, null meter or building, invalid, or in silver."""
    arrival_day = _arrival_day("ingested_at")
    has_null_identifier = F.col("meter_id").isNull() | F.col("building").isNull()
    counts = _combine_counts(
        "arrival_day",
        landed.groupBy(arrival_day, "seq")
        .count()
        .groupBy("arrival_day")
        .agg(F.sum("count").alias("landed"), F.count("*").alias("deliveries")),
        first_copies(landed)
        .groupBy(arrival_day)
        .agg(
            F.count("*").alias("firsts"),
            F.count_if(has_null_identifier).alias("null_name"),
            F.count_if(rules.SILVER_RULES.passes()).alias("in_silver"),
        ),
    )
    return counts.select(
        "arrival_day",
        "landed",
        (F.col("landed") - F.col("deliveries")).alias("redelivered"),
        (F.col("deliveries") - F.col("firsts")).alias("superseded"),
        "null_name",
        (F.col("firsts") - F.col("null_name") - F.col("in_silver")).alias("bad_value"),
        "in_silver",
    )
