"""Parse JSON into typed readings: leniently for the raw feed, strictly for topic messages."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions import json_values
from wattlake.functions.text import decode_utf8
from wattlake.functions.times import epoch_to_micros, micros_to_timestamp, iso_to_micros
from wattlake.schemas import READING_COLUMNS

# Maps each reading column to its source JSON field.
JSON_FIELDS = {
    "meter_id": "meter_id",
    "building": "building",
    "consumption_kwh": "consumption_kwh",
    "reading_ts": "timestamp",
}
ERROR_SEPARATOR = ";"
MALFORMED = "record:malformed"

_EXPECTED_JSON_TYPES = dict.fromkeys(JSON_FIELDS.values(), json_values.STRING) | {
    "consumption_kwh": json_values.NUMBER
}


def _select_without_pushdown(
    df: DataFrame, passthrough_cols: Sequence[str], columns: dict[str, Column]
) -> DataFrame:
    """Select through a single-row generator to block predicate pushdown, which would parse every row again."""
    return df.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def validate(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Validate raw JSON records against the reading contract. Supports streaming DataFrames.

    Adds the four reading columns, each null if its field is invalid, and ``errors``: the ``field:rule`` codes of all
    violations, empty for a valid record. Quoted numbers and epoch timestamps are coerced; strings are not trimmed.
    """
    epoch_micros = epoch_to_micros(json_values.integer_value("timestamp"))
    coerced = json_values.parse_objects(
        feed, F.col(payload), _EXPECTED_JSON_TYPES
    ).withColumns(
        {
            "_kwh": json_values.number_value("consumption_kwh", allow_quotes=True),
            "_micros": F.coalesce(
                iso_to_micros(json_values.string_value("timestamp")), epoch_micros
            ),
        }
    )
    meter_id = json_values.string_value("meter_id")
    building = json_values.string_value("building")
    kwh = F.col("_kwh")
    fields = {
        "meter_id": (meter_id, F.when(meter_id == "", "empty")),
        "building": (building, F.when(building == "", "empty")),
        "consumption_kwh": (kwh, F.when(kwh <= 0, "not_positive")),
        "reading_ts": (micros_to_timestamp(F.col("_micros")), F.lit(None)),
    }
    values, error_codes = {}, []
    for column, (value, constraint_error) in fields.items():
        name = JSON_FIELDS[column]
        failed_rule = (
            F.when(json_values.is_missing(name), "missing")
            .when(value.isNull(), "type")
            .otherwise(constraint_error)
        )
        values[column] = F.when(constraint_error.isNull(), value)
        error_codes.append(F.concat(F.lit(f"{name}:"), failed_rule))
    errors = F.when(
        json_values.is_object(), F.concat_ws(ERROR_SEPARATOR, *error_codes)
    ).otherwise(MALFORMED)
    return _select_without_pushdown(coerced, feed.columns, {**values, "errors": errors})


def select_routing_columns(validated: DataFrame, payload: str = "payload") -> DataFrame:
    """Prune the output of ``validate`` to what ``accepted`` and ``dead_letters`` need, which is much cheaper to cache."""
    rejected_payload = F.when(F.col("errors") != "", F.col(payload)).alias(payload)
    return validated.select("seq", *READING_COLUMNS, "errors", rejected_payload)


def accepted(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid records from ``validate`` as readings, with any ``passthrough_cols`` from the feed."""
    return validated.filter(F.col("errors") == "").select(
        "seq", *READING_COLUMNS, *passthrough_cols
    )


def _time_or_now(timestamp: datetime | Column | None) -> Column:
    return F.current_timestamp() if timestamp is None else F.lit(timestamp)


def dead_letters(
    validated: DataFrame, payload: str = "payload", *, at: datetime | None = None
) -> DataFrame:
    """Return the rejected records from ``validate`` with their original payload, errors and failure timestamp."""
    return validated.filter(F.col("errors") != "").select(
        "seq",
        F.col(payload).alias("data"),
        F.col("errors").alias("error"),
        _time_or_now(at).alias("failed_at"),
    )


def encode_messages(
    readings: DataFrame, *, at: datetime | Column | None = None
) -> DataFrame:
    """Serialize valid readings as JSON messages keyed by meter id, with microsecond timestamp precision."""
    fields = F.struct(
        *(F.col(column).alias(name) for column, name in JSON_FIELDS.items())
    )
    json_text = json_values.to_json_text(fields)
    # Spark serializes infinity as a string. 1e999 is still a JSON number and overflows to infinity when parsed.
    infinity_json = F.replace(
        json_text,
        F.lit('"consumption_kwh":"Infinity"'),
        F.lit('"consumption_kwh":1e999'),
    )
    return readings.select(
        "seq",
        F.col("meter_id").cast("binary").alias("msg_key"),
        F.when(F.col("consumption_kwh") == math.inf, infinity_json)
        .otherwise(json_text)
        .cast("binary")
        .alias("msg_value"),
        _time_or_now(at).alias("broker_ts"),
    )


def _parse_strictly(
    df: DataFrame, json_text: Column
) -> tuple[DataFrame, dict[str, Column], Column]:
    """Return the parsed rows, the reading columns (null unless all match the schema) and the first invalid JSON field."""
    parsed = json_values.parse_objects(df, json_text, _EXPECTED_JSON_TYPES).withColumns(
        {
            "_kwh": json_values.number_value("consumption_kwh"),
            "_micros": iso_to_micros(json_values.string_value("timestamp")),
        }
    )
    string_values = map(json_values.string_value, ("meter_id", "building"))
    values = dict(
        zip(
            READING_COLUMNS,
            (*string_values, F.col("_kwh"), micros_to_timestamp(F.col("_micros"))),
        )
    )
    matches_schema = F.least(*(value.isNotNull() for value in values.values()))
    invalid_field = F.coalesce(
        *(
            F.when(value.isNull(), JSON_FIELDS[column])
            for column, value in values.items()
        )
    )
    return (
        parsed,
        {column: F.when(matches_schema, value) for column, value in values.items()},
        invalid_field,
    )


def parse_with_schema(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse raw JSON records with the fixed reading schema, without type coercion or value checks.

    Adds the reading columns and ``misfit``: null if the record matches the schema, ``record`` if it is not a single
    JSON object, and otherwise the first field that is missing or has the wrong type. The reading columns are null
    unless the record matches.
    """
    parsed, reading_cols, invalid_field = _parse_strictly(feed, F.col(payload))
    output_cols = {
        **reading_cols,
        "misfit": F.when(json_values.is_object(), invalid_field).otherwise("record"),
    }
    return _select_without_pushdown(parsed, feed.columns, output_cols)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages without type coercion. Never fails on malformed messages. Supports streaming DataFrames.

    Adds ``meter_key``, the reading columns and a ``status``: ``undecodable`` if the value is not a single UTF-8 JSON
    object, ``unfit`` if any of the four fields is missing or has the wrong type, and otherwise ``ok``. The reading
    columns are null unless the status is ``ok``.
    """
    parsed, reading_cols, invalid_field = _parse_strictly(
        messages, decode_utf8(F.col("msg_value"))
    )
    status = (
        F.when(invalid_field.isNull(), "ok")
        .when(json_values.is_object(), "unfit")
        .otherwise("undecodable")
    )
    output_cols = {
        "meter_key": decode_utf8(F.col("msg_key")),
        "status": status,
        **reading_cols,
    }
    return _select_without_pushdown(parsed, messages.columns, output_cols)


def select_decoded_routing_columns(decoded: DataFrame) -> DataFrame:
    """Prune the output of ``decode_messages`` to what ``select_valid_readings`` and ``unfit_messages`` need."""
    rejected_message_cols = {
        name: F.when(F.col("status") != "ok", F.col(name))
        for name in ("msg_key", "msg_value")
    }
    return decoded.withColumns(rejected_message_cols).drop("meter_key")


def select_valid_readings(decoded: DataFrame) -> DataFrame:
    """Return the ``ok`` rows from ``decode_messages`` as readings."""
    return decoded.filter(F.col("status") == "ok").select("seq", *READING_COLUMNS)


def unfit_messages(decoded: DataFrame) -> DataFrame:
    """Return the original messages rejected by ``decode_messages``, with their status."""
    return decoded.filter(F.col("status") != "ok").drop("meter_key", *READING_COLUMNS)
