"""Render chat turns as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. Within the text, a backslash is inserted after every
``<`` that is followed by zero or more backslashes and a ``|``. This escaping is lossless and prevents the text from
injecting control tokens or forging a turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import make_struct, let, int_div
from wattlake.operators.ordered import with_window_columns, running_sum
from wattlake.operators.skew import detect_skew

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape control tokens in the text. ``unescape`` restores the original."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_chats(
    records: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    part_chars: int = 500_000,
) -> DataFrame:
    """Render the ``turns`` of each ``conv_id`` as training text, ordering records by ``position``.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``, which holds the zero-based ``start`` and ``length``, in
    code points, of each turn's text for the ``trained_roles``. A conversation yields one row with part 0 unless it
    exceeds ``part_chars``. It is then split at turn boundaries into parts of about that size, so that no task has to
    hold the whole conversation.

    Null positions sort last. Ties are broken by turn index, role, then text, and duplicate rows are not deduplicated.
    Null ids are grouped into one conversation. A single turn is never split, regardless of length. Records without
    turns are skipped, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    records = records.select("conv_id", "position", "turns")
    turn = F.col("turn")
    turns_df = records.select(
        "conv_id",
        "position",
        F.posexplode(F.coalesce("turns", F.array())).alias("index", "turn"),
    )
    turns_df = turns_df.select(
        "conv_id",
        "position",
        "index",
        F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n")).alias("head"),
        escape(turn.text).alias("body"),
        turn.role.isin(list(trained_roles)).alias("trained"),
    )
    turn_length = (F.length("head") + F.length("body") + len(TURN_END)).cast("long")
    order_by = [F.col("position").isNull(), "position", "index", "head", "body"]
    offsets_df = with_window_columns(
        turns_df,
        detect_skew(records, ["conv_id"]),
        order_by,
        end=running_sum(turn_length),
    )
    parts_df = (
        offsets_df.withColumn("start", F.col("end") - turn_length)
        .groupBy("conv_id", int_div(F.col("start"), part_chars).alias("part"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "head", "body", "trained"))
            ).alias("pieces")
        )
    )

    def to_loss_span(piece: Column) -> Column:
        start = piece.start - F.col("pieces")[0].start + F.length(piece.head)
        return make_struct(start=start.cast("int"), length=F.length(piece.body))

    rendered = F.transform(
        "pieces", lambda piece: F.concat(piece.head, piece.body, F.lit(TURN_END))
    )
    loss_spans = F.transform(
        F.filter("pieces", lambda piece: piece.trained), to_loss_span
    )
    return parts_df.select(
        "conv_id",
        "part",
        F.array_join(rendered, "").alias("text"),
        loss_spans.alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(rendered_turn: Column) -> Column:
        role_and_text = F.split(
            F.substr(rendered_turn, F.lit(len(TURN_START) + 1)), "\n", 2
        )
        return let(
            role_and_text,
            lambda fields: make_struct(
                role=F.url_decode(fields[0]), text=unescape(fields[1])
            ),
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by ``loss_spans``, concatenated in order."""
    span_texts = F.transform(
        loss_spans, lambda span: unescape(F.substr(text, span.start + 1, span.length))
    )
    return F.array_join(span_texts, "")
