"""Exact and fuzzy line-level deduplication across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import WORD_PATTERN, array_indexes, let
from wattlake.llm.edit_distance import MAX_EDITS
from wattlake.llm.edit_join import find_duplicate_lines
from wattlake.llm.rows import document_key, pack_row, unpack_row
from wattlake.sources.scratch import materialize_and_clean_up


def dedup_lines(
    docs: DataFrame, *, max_edits: int = 2, min_fuzzy_length: int = 20
) -> DataFrame:
    """Remove lines from ``text`` that are within edit distance ``max_edits`` of any earlier line in the input.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. Blank lines are always kept. Lines
    shorter than ``min_fuzzy_length`` code points require an exact match, because a few edits would make them match
    unrelated lines.

    Returns every input row with the deduplicated ``text``, the original line count ``n_lines``, and ``n_removed``.
    These overwrite input columns with the same names; other columns are unchanged. Null text stays null and has zero
    lines. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text
    are treated as one document and get the same result. Texts and lines are compared in full regardless of length.
    Empty input returns an empty result.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    lines_df = (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(F.col("line").rlike(WORD_PATTERN))
        .select(F.struct("document", "number").alias("place"), "line")
    )

    def find_lines_to_remove() -> DataFrame:
        duplicates_df = find_duplicate_lines(
            lines_df, max_edits, min_fuzzy_length
        ).select("place.*")
        return duplicates_df.groupBy("document").agg(
            F.collect_set("number").alias("removed")
        )

    lines_to_remove = materialize_and_clean_up(docs.sparkSession, find_lines_to_remove)
    joined_df = pack_row(docs, document=document_key()).join(
        lines_to_remove.for_join(), "document", "left"
    )
    text = F.col("row.text")
    removed_indexes = F.col("removed")
    output_columns = {
        "text": F.when(removed_indexes.isNull(), text).otherwise(
            _remove_lines(text, removed_indexes)
        ),
        "n_lines": F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size(removed_indexes), F.lit(0)).cast("long"),
    }
    return unpack_row(joined_df.withColumns(output_columns), *output_columns)


def _remove_lines(text: Column, removed_indexes: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(array_indexes(lines), removed_indexes), lambda i: lines[i]
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
