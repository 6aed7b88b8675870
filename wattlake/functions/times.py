"""Timestamp parsing and bucketing. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.numbers import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Epoch values above this threshold are interpreted as milliseconds, all others as seconds.
MAX_EPOCH_SECONDS = 20_000_000_000

# The first microsecond of year 1 and the last of year 9999.
_MIN_EPOCH_MICROS = -62_135_596_800 * SECOND
_MAX_EPOCH_MICROS = 253_402_300_800 * SECOND - 1

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null outside the years 1 to 9999."""
    return F.when(
        micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS), F.timestamp_micros(micros)
    )


def iso_to_micros(text: Column) -> Column:
    """Parse a full ISO 8601 datetime, with optional fraction and offset, to epoch microseconds. Return null if invalid.

    A plain cast would also accept ``'2026'`` and would interpret values without an offset in the session time zone.
    """
    sign = F.substring(text, -6, 1)
    has_offset = sign.isin("+", "-")
    local_datetime = F.when(has_offset, F.left(text, F.length(text) - 6)).otherwise(
        F.rtrim(text, F.lit("Z"))
    )
    offset_minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    offset_micros = F.when(
        has_offset, offset_minutes * F.when(sign == "-", -MINUTE).otherwise(MINUTE)
    ).otherwise(0)
    seconds = (
        F.substring(text, 1, 19).try_cast("timestamp_ntz")
        - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("long")
    fraction_micros = F.rpad(F.substring(local_datetime, 21, 6), 6, "0").try_cast(
        "long"
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        seconds * SECOND + fraction_micros - offset_micros,
    )


def epoch_to_micros(epoch_value: Column) -> Column:
    """Convert epoch seconds or milliseconds to microseconds, inferring the unit from the magnitude."""
    micros_per_unit = F.when(epoch_value > MAX_EPOCH_SECONDS, SECOND // 1000).otherwise(
        SECOND
    )
    return F.try_multiply(epoch_value, micros_per_unit)


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return floor_div(F.unix_micros(timestamp), DAY).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_micros(floor_div(F.unix_micros(timestamp), HOUR) * HOUR)


def hour_of_day(timestamp: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(floor_div(F.unix_micros(timestamp), HOUR), F.lit(24)).cast("int")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)
