"""Splitting documents into pages, and pages into overlapping chunks."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.pieces import iter_text_batches
from wattlake.functions.text import PAGE_BREAK
from wattlake.operators.ordered import first_per_key

CHUNK_KEY = ("doc_id", "page", "chunk_no")
DOCUMENT_VERSION_COLUMNS = ("doc_id", "file_path", "loaded_at")


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of at most ``size`` characters, sharing up to ``overlap`` with the previous chunk.

    Splitting is recursive: it uses the first of ``separators`` found in the text, then later separators within
    segments that are still too long, and falls back to splitting at any character.
    """

    size: int = 500
    overlap: int = 100
    separators: Sequence[str] = ("\n\n", "\n", " ")

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"the overlap must lie between 0 and the chunk size {self.size}, not at {self.overlap}"
            )

    def split(self, text: str) -> list[str]:
        """Split a string into chunks, stripping surrounding whitespace and dropping empty chunks."""
        stripped = (
            text[start:end].strip()
            for start, end in self._spans(text, 0, len(text), self.separators)
        )
        return [chunk for chunk in stripped if chunk]

    def __call__(self, text: Column) -> Column:
        """Split a text column into an array of chunks. Uses a UDF because each split depends on the previous one."""

        @F.arrow_udf("array<string>")
        def chunk_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for pages in iter_text_batches(texts):
                    yield pa.array(
                        [self.split(page or "") for page in pages.to_pylist()],
                        pa.list_(pa.string()),
                    )

        return chunk_udf(text)

    def _spans(
        self, text: str, start: int, end: int, separators: Sequence[str]
    ) -> Iterator[tuple[int, int]]:
        """Yield chunk spans by sliding a window over the split offsets of ``text[start:end]``."""
        offsets, remaining_separators = _find_split_offsets(
            text, start, end, separators
        )
        left, last = 0, len(offsets) - 1
        while left < last:
            right = bisect_right(offsets, offsets[left] + self.size) - 1
            if right == left:
                yield from self._spans(
                    text, offsets[left], offsets[left + 1], remaining_separators
                )
                left += 1
                continue
            yield offsets[left], offsets[right]
            if right == last:
                return
            min_next_start = max(
                offsets[right] - self.overlap, offsets[right + 1] - self.size
            )
            left = min(right, bisect_left(offsets, min_next_start))


def _find_split_offsets(
    text: str, start: int, end: int, separators: Sequence[str]
) -> tuple[Sequence[int], Sequence[str]]:
    for level, separator in enumerate(separators):
        match_offsets = [
            match.start()
            for match in re.compile(re.escape(separator)).finditer(text, start, end)
        ]
        if match_offsets:
            return [
                start,
                *(offset for offset in match_offsets if offset > start),
                end,
            ], separators[level + 1 :]
    return range(start, end + 1), ()


def _split_pages() -> Column:
    return F.when(F.col("body") != "", F.split("body", PAGE_BREAK))


def cut_documents(
    documents: DataFrame, chunker: Chunker = Chunker(), *, keep_empty: bool = False
) -> DataFrame:
    """Explode ``body`` into one row per chunk, with zero-based ``page`` and ``chunk_no`` and the ``chunk_text``.

    With ``keep_empty``, a page without chunks and a document without pages each produce one null-filled row.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    pages = documents.select(
        "*", explode(_split_pages()).alias("page", "page_text")
    ).drop("body")
    return pages.select(
        "*", explode(chunker(F.col("page_text"))).alias("chunk_no", "chunk_text")
    ).drop("page_text")


def with_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add ``chunk_id``, a struct of document id, page and chunk number that sorts in reading order."""
    return chunks.withColumn("chunk_id", F.struct(*CHUNK_KEY))


def compute_corpus_stats(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Count the pages, chunks and characters of every document, including those with no searchable text."""
    text, chunks = F.col("page_text"), F.col("chunks")
    pages = documents.select(
        "doc_id", "file_path", F.explode_outer(_split_pages()).alias("page_text")
    )
    return (
        pages.withColumn("chunks", chunker(text))
        .groupBy("doc_id", "file_path")
        .agg(
            F.count(text).alias("pages"),
            F.sum(F.size(chunks)).alias("chunks"),
            F.count_if(text.isNotNull() & (F.size(chunks) == 0)).alias("empty_pages"),
            F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("page_chars"),
            F.sum(F.length(F.array_join(chunks, ""))).alias("chunk_chars"),
        )
    )


def get_latest_versions(documents: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Return the most recently loaded version of each file path, breaking ties by highest document id."""
    return first_per_key(
        documents, ["file_path"], [F.desc("loaded_at"), F.desc("doc_id"), *tiebreakers]
    )


def plan_version_updates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Flag document ids to insert (``comes``), delete (``goes``) or both, so each path keeps only its latest version."""
    all_versions = existing.withColumn("is_held", F.lit(True)).unionByName(
        incoming.withColumn("is_held", F.lit(False))
    )
    latest = get_latest_versions(all_versions, F.desc("is_held"))
    # An existing document appears twice here if it is still the latest version, and once if it must be deleted.
    combined = latest.select("doc_id", "is_held").union(
        existing.select("doc_id", F.lit(True))
    )
    should_insert = F.bool_or(~F.col("is_held")).alias("comes")
    should_delete = (F.count_if("is_held") == 1).alias("goes")
    return (
        combined.groupBy("doc_id")
        .agg(should_insert, should_delete)
        .filter("comes OR goes")
    )


def summarize_version_changes(
    versions_before: DataFrame,
    chunks_before: DataFrame,
    versions_after: DataFrame,
    chunks_after: DataFrame,
) -> DataFrame:
    """Compare two index snapshots and report each path as added, replaced or kept, with its chunk counts."""

    def tag_snapshot(chunks: DataFrame, is_after: bool) -> DataFrame:
        return chunks.select("file_path", "content", F.lit(is_after).alias("now"))

    counts = (
        tag_snapshot(chunks_before, False)
        .union(tag_snapshot(chunks_after, True))
        .groupBy("file_path", "content")
        .agg(
            F.count_if(~F.col("now")).alias("before"), F.count_if("now").alias("after")
        )
        .groupBy("file_path")
        .agg(
            F.sum("before").alias("chunks_before"),
            F.sum("after").alias("chunks_after"),
            F.sum(F.when(F.col("before") > 0, F.col("after"))).alias("chunks_reused"),
        )
    )
    previous_versions = versions_before.select(
        "file_path", F.col("doc_id").alias("was")
    )
    previous_doc_id = F.col("was")
    change_type = (
        F.when(previous_doc_id.isNull(), "added")
        .when(previous_doc_id == F.col("doc_id"), "kept")
        .otherwise("replaced")
    )
    return (
        versions_after.join(previous_versions, "file_path", "left")
        .select("file_path", "doc_id", change_type.alias("change_type"))
        .join(counts, "file_path", "left")
        .fillna(0)
    )
