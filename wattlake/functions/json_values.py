"""Strict JSON parsing that preserves each field's JSON type, so ``7`` and ``"7"`` remain distinct.

``parse_objects`` adds intermediate columns to a DataFrame, and the accessor functions read fields from them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.times import ISO_FORMAT

# Spark type names for JSON values.
STRING = "STRING"
NUMBER = "DOUBLE"
INTEGER = "BIGINT"
ABSENT = "VOID"

_SIMPLE_VALUE_PATTERNS = {
    STRING: r'"[^"\\\x00-\x1f]*+"',
    NUMBER: r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Grammar for JSON values that contain no nested object or array.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR_PATTERN = rf"{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|{_SIMPLE_VALUE_PATTERNS[NUMBER]}|true|false|null){_WHITESPACE_PATTERN}"
_MEMBER_PATTERN = (
    rf"{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_SCALAR_PATTERN}"
)
_INNERMOST_PATTERN = rf"\[(?:{_SCALAR_PATTERN}(?:,{_SCALAR_PATTERN})*+|{_WHITESPACE_PATTERN})\]|\{{(?:{_MEMBER_PATTERN}(?:,{_MEMBER_PATTERN})*+|{_WHITESPACE_PATTERN})\}}"
# Matches the next innermost object or array, skipping strings. Starts at the end of the last match or inside the root object.
_NEXT_INNERMOST_PATTERN = rf'\G((?:\A{_WHITESPACE_PATTERN}\{{)?+(?:[^"\[{{]++|{_STRING_PATTERN}|(?!{_INNERMOST_PATTERN})[\[{{])*+)(?:{_INNERMOST_PATTERN})'


def to_json_text(record: Column) -> Column:
    """Serialize a struct to JSON. Unlike Spark's default, this keeps null fields and microsecond precision."""
    return F.to_json(
        record,
        {"timestampFormat": ISO_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"},
    )


def parse_objects(df: DataFrame, text: Column, fields: Mapping[str, str]) -> DataFrame:
    """Parse ``text`` as a single JSON object. ``fields`` maps field names to their expected types, in the expected order.

    Objects with exactly those fields, in that order and without escapes, take a much faster path that splits on
    quotes. All other input falls back to Spark's JSON parser, which gives the same result.
    """
    json = F.col("_json")
    parts = F.col("_pieces")
    record = F.get("_parsed.items", 0)
    members_pattern = ", ?".join(
        f'"{re.escape(name)}": ?{_SIMPLE_VALUE_PATTERNS[json_type]}'
        for name, json_type in fields.items()
    )
    is_fully_parsed = F.col("_parsed.damage").isNull() & (
        F.get("_parsed.items", 1)["_seal"] == _seal(F.col("_flat"))
    )

    def build_field_struct(
        fast_path_values: Iterable[Column], fallback_fn: Callable[[Column], Column]
    ) -> Column:
        fast_path_struct = F.struct(
            *(value.alias(name) for name, value in zip(fields, fast_path_values))
        )
        fallback_struct = F.struct(
            *(fallback_fn(record[name]).alias(name) for name in fields)
        )
        return F.when(parts.isNotNull(), fast_path_struct).when(
            is_fully_parsed & record.isNotNull(), fallback_struct
        )

    field_types = build_field_struct(
        map(F.lit, fields.values()),
        lambda value: F.coalesce(F.schema_of_variant(value), F.lit(ABSENT)),
    )
    field_values = build_field_struct(
        _extract_simple_fields(parts, fields), lambda value: value.try_cast("string")
    )
    return (
        df.withColumn("_json", text)
        .withColumn(
            "_pieces",
            F.when(json.rlike(rf"\A\{{{members_pattern}\}}\z"), F.split(json, '"')),
        )
        .withColumn("_flat", F.when(parts.isNull(), _replace_nested_values(json)))
        .withColumn(
            "_parsed",
            F.when(parts.isNull(), _parse_with_checksum(F.col("_flat"), fields)),
        )
        .withColumns({"_kinds": field_types, "_texts": field_values})
    )


def _replace_nested_values(json: Column) -> Column:
    """Replace each well-formed nested object or array with ``true``, innermost first. Malformed values are left as is.

    Requested fields must be scalars, and Spark's parser would reject duplicate keys or deep nesting in nested values.
    """
    open_bracket_count = F.regexp_count(json, F.lit(r"[\[{]"))

    def replace_innermost(state: Column, _: Column) -> Column:
        replaced = F.regexp_replace(state.text, _NEXT_INNERMOST_PATTERN, "$1 true ")
        next_state = F.struct(replaced.alias("text"), state.text.alias("before"))
        return F.when(state.text == state.before, state).otherwise(next_state)

    initial_state = F.struct(json.alias("text"), F.lit("").alias("before"))
    return F.when(
        open_bracket_count > 1,
        F.aggregate(
            F.sequence(F.lit(2), open_bracket_count), initial_state, replace_innermost
        ).text,
    ).otherwise(json)


def _seal(json: Column) -> Column:
    return F.xxhash64(json).cast("string")


def _parse_with_checksum(json: Column, fields: Mapping[str, str]) -> Column:
    """Parse JSON with a checksum appended, since Spark otherwise stops after the first value and accepts ``{...} junk``."""
    wrapped_json = F.concat(
        F.lit('{"items":['), json, F.lit(',{"_seal":'), _seal(json), F.lit("}]}")
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in fields)
    return F.from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}, _seal: string>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_simple_fields(
    parts: Column, fields: Mapping[str, str]
) -> Iterator[Column]:
    """Yield each field's value from a fast-path object that has been split on quotes."""
    name_index = 1
    for json_type in fields.values():
        yield (
            parts[name_index + 2]
            if json_type == STRING
            else F.btrim(parts[name_index + 1], F.lit(":, }"))
        )
        name_index += 4 if json_type == STRING else 2


def is_object() -> Column:
    """Return whether the input was exactly one JSON object."""
    return F.col("_kinds").isNotNull()


def is_missing(name: str) -> Column:
    """Return whether a field is absent or a JSON null."""
    return F.col(f"_kinds.{name}") == ABSENT


def string_value(name: str) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return F.when(F.col(f"_kinds.{name}") == STRING, F.col(f"_texts.{name}"))


def integer_value(name: str) -> Column:
    """Return the field's value if it is a 64-bit JSON integer, otherwise null. Its expected type must not be ``NUMBER``."""
    return F.when(
        F.col(f"_kinds.{name}") == INTEGER, F.col(f"_texts.{name}").try_cast("long")
    )


def number_value(name: str, *, allow_quotes: bool = False) -> Column:
    """Return the field's value if it is a JSON number, otherwise null.

    ``"NaN"``, ``"1d"`` and ``" 1"`` are rejected even with ``allow_quotes``.
    """
    json_type = F.col(f"_kinds.{name}")
    text = F.col(f"_texts.{name}")
    is_number = json_type.isin(NUMBER, INTEGER) | json_type.startswith("DECIMAL")
    if allow_quotes:
        is_number |= (json_type == STRING) & text.rlike(
            rf"\A{_SIMPLE_VALUE_PATTERNS[NUMBER]}\z"
        )
    return F.when(is_number, text.try_cast("double"))
