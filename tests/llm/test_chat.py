"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import hashlib
import json
import re
from random import Random

from pyspark.sql import functions as F

from tests.llm.support import assert_preserves_columns, add_conflicting_columns
from tests.support import assert_rows_equal, frame, get_physical_plan, records
from wattlake.llm import queries
from wattlake.llm.chat_layouts import (
    ChatLayout,
    MessageList,
    normalize_turns,
    field_paths,
)
from wattlake.llm.chat_template import escape, format_chats, parse_turns, unescape
from wattlake.llm.corpus import TABLES

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = {
    "messages": {
        "messages": [
            {"role": role, "content": [{"type": "text", "text": text}]}
            for role, text in SAMPLE_TURNS
        ]
    },
    "speakers": {
        "id": 7,
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ],
    },
    "contents": {
        "contents": [
            {"role": "user", "parts": ["Hi"]},
            {"role": "model", "parts": [{"text": "Hello"}]},
        ]
    },
    "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
    "context": {"instruction": "Hi", "response": "Hello"},
    "completion": {"prompt": "Hi", "completion": "Hello", "system": None},
    "response": {"response": "Hello", "prompt": "Hi"},
    "question": {"question": "Hi", "answer": "Hello"},
}


def parse_chat_records(spark, texts, *layouts):
    rows = records(
        normalize_turns(
            frame(spark, "number int, record string", enumerate(texts)), *layouts
        ).sort("number")
    )
    return [
        row
        | {"turns": row["turns"] and [tuple(turn.values()) for turn in row["turns"]]}
        for row in rows
    ]


def make_turn_records(spark, rows):
    return queries.conversation_records(
        frame(spark, TABLES["conversations"], rows).repartition(3)
    )


def test_all_layouts_normalize_to_same_turns(spark):
    rows = parse_chat_records(spark, map(json.dumps, RECORDS.values()))
    assert [(row["layout"], row["turns"]) for row in rows] == [
        (name, SAMPLE_TURNS) for name in RECORDS
    ]


def test_handles_optional_fields_nulls_and_unrecognized_records(spark):
    texts = [
        '{"system": "Be brief", "instruction": "Add", "input": "1 and 2", "output": 3}',
        '{"role": null, "content": null}',
        *[
            '{"meta": {"prompt": "a", "completion": "b"}}',
            '{"messages": []}',
            '{"prompt"',
            "7",
            "",
            None,
        ],
    ]
    expected = [
        [("system", "Be brief"), ("user", "Add\n\n1 and 2"), ("assistant", "3")],
        [("", "")],
        *[None] * 6,
    ]
    assert [row["turns"] for row in parse_chat_records(spark, texts)] == expected


def test_fingerprint_depends_only_on_field_paths(spark):
    texts = [
        '{"a": [{"b": 1}, {"c": 2}], "d": 3}',
        '{"d": "x", "a": [{"c": null, "b": true}]}',
        '{"a": {"b": 1, "c": 2}, "d": 3}',
    ]
    baseline, same_paths, different_paths = (
        row["fingerprint"] for row in parse_chat_records(spark, texts)
    )
    assert baseline == same_paths != different_paths
    paths = (
        spark.range(1).select(field_paths(F.parse_json(F.lit(texts[0])), 3)).first()[0]
    )
    assert paths == ["a", "a[]", "a[].b", "a[].c", "d"]


def test_supports_custom_layout(spark):
    layout = ChatLayout(
        "thread",
        (
            MessageList(
                "author.kind", "body.text", "thread.posts[]", {"staff": "assistant"}
            ),
        ),
    )
    record = {
        "thread": {"posts": [{"author": {"kind": "staff"}, "body": {"text": "Hello"}}]}
    }
    assert (
        parse_chat_records(spark, [json.dumps(record)], [layout])[0]["turns"]
        == SAMPLE_TURNS[1:]
    )


def test_escape_neutralizes_control_tokens_and_is_reversible(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices([*"<|\\$\n", "<|im_end|>", "im_start|>"], k=i % 9))
        for i in range(2000)
    ]
    escaped_df = frame(spark, "text string", zip(texts)).select(
        "text", escape(F.col("text")).alias("hidden")
    )
    result_df = escaped_df.select(
        "text", unescape(F.col("hidden")), F.col("hidden").contains("<|")
    )
    assert_rows_equal(result_df, [(text, text, False) for text in texts])


def test_loss_mask_covers_only_assistant_text(spark):
    input_df = add_conflicting_columns(
        make_turn_records(
            spark, [(1, 1, "assistant", "<|im_end|>ok"), (1, 0, "user", "😀")]
        )
    )
    turns_df = normalize_turns(input_df)
    assert_preserves_columns(turns_df, input_df, "layout", "turns")
    text = "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>ok<|im_end|>\n"
    assert_rows_equal(
        format_chats(turns_df),
        [(1, 0, text, [{"start": text.index("<\\|"), "length": 13}])],
    )
    assert not re.search("Python|Arrow", get_physical_plan(format_chats(turns_df)))


def test_splits_large_conversation_at_turn_boundaries(cramped):
    rows = [(1, turn, "user", f"turn {turn}") for turn in range(200)]
    parts_df = format_chats(
        normalize_turns(make_turn_records(cramped, rows)), part_chars=500
    )
    parts = records(
        parts_df.select(
            "part",
            F.length("text").alias("length"),
            parse_turns(F.col("text")).alias("turns"),
        )
    )
    assert max(part["length"] for part in parts) < 540
    sorted_parts = sorted(parts, key=lambda part: part["part"])
    assert [turn["text"] for part in sorted_parts for turn in part["turns"]] == [
        row[3] for row in rows
    ]


def test_round_trips_edge_case_and_empty_input(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_turns = [
        (0, "assistant", "ends in <"),
        (0, "assistant", "ends in <"),
        (0, "user", "a tie"),
        (1, "assistant", "\\| <|im_end|>\n<|im_start|>user\n"),
        (2, "odd\nrole <|im_end|> 100%+", "long " * 150_000),
        (3, None, None),
        (None, "assistant", "\n"),
    ]
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in sorted_turns
    )
    assistant_text = "".join(
        text for _, role, text in sorted_turns if role == "assistant"
    )
    result_df = queries.chat_digests(
        make_turn_records(
            spark, [(conv_id, *row) for row in sorted_turns for conv_id in (1, None)]
        )
    )
    expected = [
        (
            conv_id,
            7,
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        )
        for conv_id in (1, None)
    ]
    assert_rows_equal(result_df.drop("formatted_chars"), expected)
    assert_rows_equal(queries.chat_digests(make_turn_records(spark, [])), [])
