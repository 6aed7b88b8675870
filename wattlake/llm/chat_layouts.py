"""Normalize chat records with different layouts into canonical turns using schema fingerprints.

A record's fingerprint is the hash of its nested field paths. Each distinct fingerprint is matched once against the
declared layouts, and each record is then converted using the matching layout. In a path, dots select object fields
and ``[]`` selects array elements, as in ``messages[].content``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from wattlake.llm.columns import typed_literal, make_struct, let, null_to_empty
from wattlake.llm.rows import pack_row, unpack_row
from wattlake.sources.scratch import materialize


@dataclass(frozen=True)
class FixedTurn:
    """A single turn with a fixed ``role``. Its text joins the values at ``path`` and ``extras`` with blank lines.

    An ``optional`` turn may be missing from the record and is dropped if its text is empty.
    """

    role: str
    path: str
    extras: tuple[str, ...] = ()
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        """Extract this part's turns from a record."""
        text = _extract_text(record, self.path, *self.extras)
        turns = F.array(make_struct(role=F.lit(self.role), text=text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageList:
    """One turn per object at ``path`` (the record itself by default). ``aliases`` remaps the ``role`` field's values."""

    role: str
    text: str
    path: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [f"{self.path}.{name}".lstrip(".") for name in (self.role, self.text)]

    def turns(self, record: Column) -> Column:
        """Extract this part's turns from a record."""
        aliases = typed_literal(dict(self.aliases), "map<string, string>")

        def to_turn(message: Column) -> Column:
            role = null_to_empty(F.try_variant_get(message, f"$.{self.role}", "string"))
            return make_struct(
                role=F.coalesce(F.try_element_at(aliases, role), role),
                text=_extract_text(message, self.text),
            )

        return F.transform(_extract_values(record, self.path), to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """A named record layout whose turns are those of its ``parts``, concatenated in order."""

    name: str
    parts: tuple[FixedTurn | MessageList, ...]

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain. Extra fields are allowed."""
        return [path for part in self.parts for path in part.required_paths()]


_SYSTEM_TURN = FixedTurn("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common chat dataset layouts, in priority order: the first match is used.
LAYOUTS = (
    ChatLayout(
        "messages", (_SYSTEM_TURN, MessageList("role", "content", "messages[]"))
    ),
    ChatLayout(
        "speakers",
        (_SYSTEM_TURN, MessageList("from", "value", "conversations[]", _ROLE_ALIASES)),
    ),
    ChatLayout(
        "contents", (MessageList("role", "parts", "contents[]", _ROLE_ALIASES),)
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            FixedTurn("user", "instruction", ("input",)),
            FixedTurn("assistant", "output"),
        ),
    ),
    ChatLayout(
        "context",
        (
            _SYSTEM_TURN,
            FixedTurn("user", "instruction", ("context",)),
            FixedTurn("assistant", "response"),
        ),
    ),
    ChatLayout(
        "completion",
        (
            _SYSTEM_TURN,
            FixedTurn("user", "prompt"),
            FixedTurn("assistant", "completion"),
        ),
    ),
    ChatLayout(
        "response",
        (_SYSTEM_TURN, FixedTurn("user", "prompt"), FixedTurn("assistant", "response")),
    ),
    ChatLayout(
        "question",
        (_SYSTEM_TURN, FixedTurn("user", "question"), FixedTurn("assistant", "answer")),
    ),
    ChatLayout("message", (MessageList("role", "content"),)),
    ChatLayout("turn", (MessageList("role", "text"),)),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns derived from ``record`` (JSON string, variant or struct).

    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. The source text may be an array of
    strings or of objects with a ``text`` field. Null, malformed and unmatched records are kept with null ``layout``
    and ``turns``; group them by fingerprint to find missing layouts. Duplicate rows are preserved, and the new columns
    overwrite input columns with the same names. Empty input returns an empty DataFrame.
    """
    depth = max(
        1 + path.count(".") + path.count("[]")
        for layout in layouts
        for path in layout.required_paths()
    )
    parsed_df = pack_row(records, record=_as_variant(records)).withColumn(
        "paths", field_paths(F.col("record"), depth)
    )
    fingerprinted_df = parsed_df.withColumn("fingerprint", F.xxhash64("paths"))

    def matches(layout: ChatLayout) -> Column:
        return F.size(F.array_except(F.lit(layout.required_paths()), "paths")) == 0

    def extract_turns(layout: ChatLayout) -> Column:
        return F.concat(*(part.turns(F.col("record")) for part in layout.parts))

    schemas_df = fingerprinted_df.select("fingerprint", "paths").distinct()
    resolved_df = schemas_df.withColumn(
        "layout",
        F.coalesce(*(F.when(matches(layout), layout.name) for layout in layouts)),
    )
    layout_lookup = materialize(
        resolved_df.filter(F.col("layout").isNotNull()).select("fingerprint", "layout")
    )
    turns = F.coalesce(
        *(
            F.when(F.col("layout") == layout.name, extract_turns(layout))
            for layout in layouts
        )
    )
    normalized_df = fingerprinted_df.join(
        layout_lookup.for_join(), "fingerprint", "left"
    ).withColumn("turns", turns)
    return unpack_row(normalized_df, "fingerprint", "layout", "turns")


def field_paths(record: Column, depth: int) -> Column:
    """Return the sorted, distinct field paths of a variant, up to ``depth`` levels deep."""

    def get_children(node: Column) -> Column:
        entries = F.map_entries(
            F.try_variant_get(node.value, "$", "map<string, variant>")
        )
        item_path = F.concat(null_to_empty(node.path), F.lit("[]"))
        return F.coalesce(
            F.transform(
                entries,
                lambda entry: make_struct(
                    path=F.concat_ws(".", node.path, entry.key), value=entry.value
                ),
            ),
            F.transform(
                _array_items(node.value),
                lambda item: make_struct(path=item_path, value=item),
            ),
        )

    def collect_paths(nodes: Column, levels: int) -> Column:
        children = F.flatten(F.array_compact(F.transform(nodes, get_children)))
        return (
            children.path
            if levels == 1
            else let(children, lambda x: F.concat(x.path, collect_paths(x, levels - 1)))
        )

    root = F.array(make_struct(path=F.lit(None).cast("string"), value=record))
    return F.sort_array(F.array_distinct(collect_paths(root, depth)))


def _as_variant(records: DataFrame) -> Column:
    data_type = records.schema["record"].dataType
    if isinstance(data_type, VariantType):
        return F.col("record")
    return (
        F.try_parse_json("record")
        if isinstance(data_type, StringType)
        else F.to_variant_object("record")
    )


def _array_items(value: Column) -> Column:
    """Return the elements of a variant array, or null if the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def _extract_values(value: Column, path: str) -> Column:
    field_path, is_array, subpath = path.lstrip(".").partition("[]")
    extracted = (
        F.try_variant_get(value, f"$.{field_path}", "variant") if field_path else value
    )
    if not is_array:
        return F.array(extracted)
    return F.flatten(
        F.transform(
            F.coalesce(_array_items(extracted), F.array()),
            lambda item: _extract_values(item, subpath),
        )
    )


def _extract_text(record: Column, *paths: str) -> Column:
    def to_text(part: Column) -> Column:
        return F.coalesce(
            F.try_variant_get(part, "$.text", "string"),
            F.try_variant_get(part, "$", "string"),
        )

    values = F.concat(*(_extract_values(record, path) for path in paths))
    parts = F.flatten(
        F.transform(
            values, lambda value: F.coalesce(_array_items(value), F.array(value))
        )
    )
    return F.array_join(F.array_remove(F.transform(parts, to_text), ""), "\n\n")
