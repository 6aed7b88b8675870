"""Carrying a caller's rows through an operator, whatever their columns are called and however their ids repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import make_struct
from wattlake.operators.ordered import first_per_key
from wattlake.sources.scratch import MaterializedFrame

DOCUMENT_KEY = "struct<unnamed: boolean, doc_id: bigint, content: bigint>"


def document_key(*content: str) -> Column:
    """What tells documents apart: ``doc_id`` and a hash of the ``content`` columns, by default the text.

    Keys are never null, so they can be joined on. They sort by id, with null ids last.
    """
    doc_id = F.col("doc_id").cast("long")
    return make_struct(
        unnamed=doc_id.isNull(),
        doc_id=doc_id,
        content=F.xxhash64(*(content or ["text"])),
    )


def pack_row(rows: DataFrame, **beside: Column) -> DataFrame:
    """Put all columns into the struct ``row``, where no working column can clash with them."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in beside.items()),
    )


def unpack_row(packed: DataFrame, *results: str) -> DataFrame:
    """Undo ``pack`` and add the ``results`` columns. Each replaces an input column of the same name."""
    row = F.col("row")
    for name in results:
        row = row.withField(name, F.col(name))
    return packed.select(row.alias("row")).select("row.*")


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a costly struct as columns. Each replaces an input column of the same name."""
    computed = _evaluate_once_per_row(rows, result)
    return unpack_row(computed, *computed.columns[1:])


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter by a costly condition, which is not pushed below a shuffle that spreads the rows out."""
    return unpack_row(
        _evaluate_once_per_row(rows, make_struct(passes=condition)).filter("passes")
    )


def _evaluate_once_per_row(rows: DataFrame, result: Column) -> DataFrame:
    """The optimizer copies a projected expression into each filter on it, but never the output of a generator."""
    return rows.select(F.struct("*").alias("row"), F.inline(F.array(result)))


def apply_copy_counts(
    rows: DataFrame, key: Column, decisions: MaterializedFrame
) -> DataFrame:
    """Repeat or drop rows as decided per key, leaving their columns as they are.

    ``decisions`` has the key as ``document``, the number of rows ``found`` with it, and the number ``wanted``.
    """
    decided = pack_row(rows, document=key).join(decisions.for_join(), "document")
    if not decisions.frame.filter(F.col("found") > 1).isEmpty():
        repeated = first_per_key(
            decided.filter(F.col("found") > 1),
            ["document"],
            [F.xxhash64(F.to_json("row"))],
        )
        decided = decided.filter(F.col("found") == 1).unionByName(repeated)
    return unpack_row(
        decided.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("wanted").cast("int")))
        )
    )
