"""Tests for validating and decoding JSON readings. All records, including the corrupt ones, are synthetic."""

import json
import math
from random import Random

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, at, frame, records
from wattlake.operators import validation
from wattlake.operators.intake import take_first_messages
from wattlake.schemas import READING_SCHEMA, READING_COLUMNS
from wattlake.session import temporary_settings
from wattlake.sources.topics import ARRIVAL_ORDER

VALID_FIELDS = {
    "meter_id": '"M1"',
    "building": '"Hall"',
    "consumption_kwh": "1.5",
    "timestamp": '"2026-03-02T10:00:00"',
}
JSON_VALUES = [
    *'null true [] {} {"a":1} 7 0 -0.0 -8 1.0 1e2 1E-400 1e999 -1e999 0.1234567890123456789012345 01 +1 .5 1.'.split(),
    *"NaN Infinity 'x' 1772445600 1772445600123 20000000000 20000000001 -5 1772445600.5 253402300800000".split(),
    *[
        "9" * 19,
        "9" * 45,
        '"a\tb"',
        r'"\x"',
        r'"1"',
        r'"a\"b\\"',
        '"é😀"',
        '": "',
        '"}"',
    ],
    *[
        '{"a":1,"a":2}',
        '[{"a":[],"a":{}}, "]"]',
        "[1,]",
        "[1 2]",
        '{"a":[}]}',
        "[[1][2]]",
        "{[]:1}",
        '["\\x"]',
    ],
    *["[" * 1100 + "]" * 1100, "[" * 1100 + "]" * 1099],
    *map(
        json.dumps,
        [
            "",
            " ",
            "7",
            "18.5",
            "-2",
            "1e3",
            "1,5",
            " 1",
            "1d",
            "NaN",
            "Infinity",
            "+1",
            "0x10",
            "٣",
        ],
    ),
    *map(
        json.dumps,
        [
            "2026",
            "2026-03-02",
            "2026-03-02T10:00",
            "2026-3-2T10:00:00",
            "2026-02-29T10:00:00",
        ],
    ),
    *map(
        json.dumps,
        [
            "0000-01-01T00:00:00",
            "1582-10-10T00:00:00",
            "1969-12-31T23:59:59.5",
            "2026-03-08 02:30:00",
        ],
    ),
    *(
        f'"2026-03-02T{time_of_day}"'
        for time_of_day in [
            "24:00:00",
            "23:59:60",
            "10:00:00.",
            "10:00:00.1234567891",
            "10:00:00 ",
        ]
    ),
    *(
        f'"2026-03-02T10:00:00{zone}"'
        for zone in ["Z", "z", ".5Z", "+05:30", ".25-23:59", "+0530", "+24:00", r"\n"]
    ),
]


def format_json_object(fields: dict, comma: str = ", ", colon: str = ": ") -> str:
    return (
        "{"
        + comma.join(f'"{name}"{colon}{value}' for name, value in fields.items())
        + "}"
    )


def generate_payloads() -> list[str | None]:
    valid_json = format_json_object(VALID_FIELDS)
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "{}",
        "[]",
        f"[{valid_json}]",
        f" \n{valid_json}\t",
    ]
    payloads += [
        valid_json.upper(),
        valid_json[:-1] + ",}",
        valid_json + "]}",
        valid_json[:-2] + "\t}",
    ]
    payloads += [
        valid_json + suffix
        for suffix in (" junk", valid_json, f",{valid_json}", "]", "}", ',{"_seal":1}]')
    ]
    for name in VALID_FIELDS:
        payloads.append(
            format_json_object(
                {key: value for key, value in VALID_FIELDS.items() if key != name}
            )
        )
        for value in JSON_VALUES:
            payloads += [
                format_json_object(VALID_FIELDS | {name: value}),
                format_json_object(VALID_FIELDS | {name: value}, " ,\n", " : "),
            ]
            payloads += [
                f'{valid_json[:-1]}, "{name}": {value}}}',
                f'{{"{name}": {value}, {valid_json[1:]}',
            ]
    payloads += [
        format_json_object({"extra": value, **VALID_FIELDS})
        for value in [*JSON_VALUES, valid_json, '{"a": 1, "a": 2}', '{"a": }']
    ]
    rng = Random(3)
    for _ in range(3000):
        start = rng.randrange(len(valid_json))
        end = start + rng.choice([0, 1, 1, 200])
        payloads.append(
            valid_json[:start] + rng.choice([*'"{}[]:,\\ 0e-\t', ""]) + valid_json[end:]
        )
    return payloads


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_matches_reference_parser(spark, ansi):
    payloads = generate_payloads()
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        validated_df = validation.validate(
            frame(spark, "seq long, payload string", enumerate(payloads)).repartition(2)
        )
        assert_rows_equal(
            validated_df,
            [
                (seq, text, *brute_force.validate_payload(text))
                for seq, text in enumerate(payloads)
            ],
        )


def test_decoding_matches_reference_parser(spark):
    payloads = generate_payloads()
    messages_df = frame(
        spark,
        "text string, msg_key binary, msg_value binary",
        [(text, b"k", text) for text in payloads],
    )
    decoded_df = validation.decode_messages(messages_df.repartition(2)).select(
        "text", "status", *READING_COLUMNS
    )
    assert_rows_equal(
        decoded_df, [(text, *brute_force.decoded(text)) for text in payloads]
    )


def test_invalid_utf8_is_undecodable(spark):
    value = format_json_object(VALID_FIELDS).encode().replace(b"Hall", b"H\xffll")
    decoded_df = validation.decode_messages(
        frame(spark, "msg_key binary, msg_value binary", [(b"\xc3", value)])
    )
    assert_rows_equal(decoded_df.select("meter_key", "status"), [(None, "undecodable")])


def test_encode_decode_round_trip(spark):
    rows = [
        (1, 'quote " and \\', "line\nbreak\x00 倉庫 😀", 5e-324, at(micros=1)),
        (2, " ", '"consumption_kwh":"Infinity"', math.inf, at(days=-200_000)),
        (3, "M3", "Hall", 0.1 + 0.2, at(days=2_000_000, micros=999_999)),
    ]
    decoded_df = validation.decode_messages(
        validation.encode_messages(frame(spark, f"seq long, {READING_SCHEMA}", rows))
    )
    assert_rows_equal(
        decoded_df.select("seq", *READING_COLUMNS, "meter_key"),
        [(*row, row[1]) for row in rows],
    )


def test_dead_letters_preserve_payload_and_list_all_errors(spark):
    payload = '{"meter_id": "", "consumption_kwh": -8, "timestamp": "soon"}'
    validated_df = validation.validate(
        frame(spark, "seq long, payload string", [(1, payload)])
    )
    (dead_letter,) = records(validation.dead_letters(validated_df))
    assert dead_letter["data"] == payload and dead_letter["failed_at"] is not None
    assert (
        dead_letter["error"]
        == "meter_id:empty;building:missing;consumption_kwh:not_positive;timestamp:type"
    )


@pytest.mark.parametrize(
    "limit, count", [(4, 4), (0, 120), (None, 120), (50, 50), (500, 120)]
)
def test_take_first_messages_applies_limit(either, limit, count):
    messages_df = frame(
        either, "seq long", [(seq // 2,) for seq in reversed(range(120))]
    )
    assert_rows_equal(
        take_first_messages(messages_df, limit), [(i + 1, i // 2) for i in range(count)]
    )


def test_take_first_messages_orders_partitioned_topic_by_broker_timestamp(spark):
    messages_df = frame(
        spark, "seq long, broker_ts timestamp", [(1, at(3)), (2, at(1)), (3, at(2))]
    )
    assert_rows_equal(
        take_first_messages(messages_df, 2, ARRIVAL_ORDER).select("message_no", "seq"),
        [(1, 2), (2, 3)],
    )
