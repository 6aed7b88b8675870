"""Persisted search indexes: a keyword index over chunks, and a combined chunk, vector and keyword index over documents."""

from __future__ import annotations

import logging
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattlake.errors import IndexMismatchError
from wattlake.functions.text import digest
from wattlake.models.encoders import Encoder, hashing_encoder, get_encoder_identity
from wattlake.operators.chunking import (
    DOCUMENT_VERSION_COLUMNS,
    Chunker,
    get_latest_versions,
    cut_documents,
    plan_version_updates,
    with_chunk_ids,
)
from wattlake.operators.frames import union_all
from wattlake.operators.ordered import first_per_key
from wattlake.operators.postings import (
    KeywordIndex,
    count_terms,
    build_inverted_index,
    update_term_counts,
    compute_idf,
)
from wattlake.operators.skew import filter_by_ids, lookup_join
from wattlake.session import run_concurrently
from wattlake.sources.scratch import MaterializedFrame, materialize
from wattlake.sources.tables import Table, WriteId

log = logging.getLogger(__name__)

# Marks versions of the entries table that were written by a full overwrite and therefore contain no tombstones.
_FULL_INDEX = "whole"


def check_index_settings(table: Table, **settings: object) -> None:
    """Raise ``IndexMismatchError`` if the table's metadata shows that it was built with different settings."""
    for name, value in settings.items():
        if (recorded := table.notes.get(name, value)) != value:
            raise IndexMismatchError(
                f"{table.path} was made with the {name} {recorded}, not {value}; use that or rebuild it"
            )


class KeywordStore:
    """Persisted postings and term weights for a set of chunks."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = Table(spark, f"{path}/postings")
        self.weights = Table(spark, f"{path}/weights")

    def build(self, chunks: DataFrame) -> KeywordIndex:
        """Rebuild the index from ``chunks``, overwriting the existing one."""
        self.postings.overwrite(build_inverted_index(chunks))
        self.weights.overwrite(compute_idf(count_terms(self.postings.read())))
        return self.read()

    def read(self) -> KeywordIndex:
        """Return the current keyword index."""
        return KeywordIndex(self.postings.read(), self.weights.read())


class IndexCounts(NamedTuple):
    """Page and chunk counts of an indexed collection."""

    pages: int
    chunks: int


class IndexSnapshot(NamedTuple):
    """A point-in-time snapshot of an index.

    ``chunks`` has each chunk's ``chunk_id``, source, page, text and embedding. ``editions`` has the id, path and load
    time of every document version, including those without chunks.
    """

    chunks: DataFrame
    editions: DataFrame
    keywords: KeywordIndex


class DocumentIndex:
    """A searchable collection of documents.

    The ``entries`` table holds every chunk with its embedding, plus a placeholder row for each empty page and
    document. It records the encoder and chunker; searching or refreshing with different ones raises
    ``IndexMismatchError``. Postings and term weights are derived from it and record the version they were built from.

    Superseded document versions are scattered across the tables, so a refresh soft-deletes them to avoid a rewrite. It
    appends the new entries and, for each removed document, a tombstone with its ``retired_rows`` count that hides it
    from all readers. Once more than ``purge_share`` of the rows are soft-deleted, the refresh compacts the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoder: Encoder = hashing_encoder,
        chunker: Chunker = Chunker(),
        purge_share: float = 0.1,
    ):
        self.spark = spark
        self.encoder = encoder
        self.chunker = chunker
        self.purge_share = purge_share
        self.entries = Table(spark, f"{path}/entries")
        self.postings = Table(spark, f"{path}/postings")
        self.weights = Table(spark, f"{path}/weights")

    def read(self) -> IndexSnapshot:
        """Return a snapshot of the current index. Later writes do not affect it."""
        deleted_ids, _ = self._retired()
        active_entries = _exclude_documents(self.entries.read(), deleted_ids)
        postings = _exclude_documents(
            self.postings.read().select("*", "chunk_id.doc_id"), deleted_ids
        ).drop("doc_id")
        return IndexSnapshot(
            _select_chunks(active_entries),
            _select_document_versions(active_entries),
            KeywordIndex(postings, self.weights.read()),
        )

    def check_encoder(self) -> None:
        """Raise ``IndexMismatchError`` if the stored embeddings were produced by a different encoder."""
        check_index_settings(self.entries, encoder=self._settings["encoder"])

    def build(self, documents: DataFrame) -> IndexCounts:
        """Rebuild the index from all given documents, regardless of path, in a single pass without a shuffle."""
        self._store_whole(
            self._cut(documents).withColumn(
                "embedding", self.encoder(F.col("chunk_text"))
            )
        )
        entries = self.entries.read()
        counts, _ = run_concurrently(
            self.spark,
            lambda: _count_entries(entries),
            lambda: self._index_keywords(entries),
        )
        log.info("indexed %d pages as %d chunks", *counts)
        return counts

    def refresh(self, documents: DataFrame) -> None:
        """Incrementally index new files and versions, keeping only the latest version's chunks for each of their paths.

        Only incoming text is tokenized, and only text absent from the superseded versions is embedded. The next
        refresh recovers from an interrupted one, and repeating a completed refresh is a no-op.
        """
        latest_versions = materialize(
            get_latest_versions(documents.select(*DOCUMENT_VERSION_COLUMNS))
        )
        if not self.entries.exists():
            self.build(lookup_join(documents, latest_versions, ["doc_id"], "left_semi"))
            return
        check_index_settings(self.entries, **self._settings)
        deleted_ids, deleted_row_count = self._retired()
        active_entries = _exclude_documents(self.entries.read(), deleted_ids)
        if not self.weights.has_applied(self._entries_version()):
            self._index_keywords(active_entries)
        indexed_versions = lookup_join(
            _select_document_versions(active_entries),
            latest_versions,
            ["file_path"],
            "left_semi",
        )
        updates = materialize(
            plan_version_updates(indexed_versions, latest_versions.frame)
        )
        if not updates.rows:
            return

        added_ids = updates.derive(updates.frame.filter("comes").select("doc_id"))
        removed_ids = updates.derive(updates.frame.filter("goes").select("doc_id"))
        removed_entries = materialize(
            filter_by_ids(self.entries.read(), removed_ids, "doc_id")
        )
        new_chunks = self._cut(
            lookup_join(documents, added_ids, ["doc_id"], "left_semi")
        )
        new_entries = self._reuse_or_embed(new_chunks, removed_entries.frame)
        # A tombstone would also hide a new version that reuses the old version's id.
        reuses_ids = not updates.frame.filter("comes AND goes").isEmpty()
        if (
            reuses_ids
            or deleted_row_count + removed_entries.rows
            > self.purge_share * self.entries.size
        ):
            self._store_whole(
                union_all(
                    [_exclude_documents(active_entries, removed_ids), new_entries]
                )
            )
            self._index_keywords(self.entries.read())
            return
        tombstones = removed_entries.frame.groupBy("doc_id").agg(
            F.count("*").alias("retired_rows")
        )
        self.entries.append(union_all([new_entries, tombstones]))
        new_postings = build_inverted_index(
            _select_chunks(filter_by_ids(self.entries.read(), added_ids, "doc_id"))
        )
        self.postings.append(new_postings)
        self._save_weights(
            update_term_counts(
                self.weights.read(),
                new_postings,
                build_inverted_index(_select_chunks(removed_entries.frame)),
            )
        )

    @cached_property
    def _settings(self) -> dict[str, str]:
        return {
            "encoder": get_encoder_identity(self.spark, self.encoder),
            "chunker": repr(self.chunker),
        }

    def _retired(self) -> tuple[MaterializedFrame | None, int]:
        """Return the ids of soft-deleted documents (``None`` after a full overwrite) and their total entry count."""
        if self.entries.has_applied(WriteId(_FULL_INDEX, self.entries.version)):
            return None, 0
        tombstones = self.entries.read().filter(F.col("retired_rows").isNotNull())
        observation = Observation()
        deleted_ids = materialize(
            tombstones.observe(observation, F.sum("retired_rows").alias("rows")),
            "doc_id",
        )
        return deleted_ids, observation.get["rows"] or 0

    def _store_whole(self, entries: DataFrame) -> None:
        active_entries = entries.withColumn("retired_rows", F.lit(None).cast("long"))
        self.entries.overwrite(
            active_entries,
            WriteId(_FULL_INDEX, self.entries.version + 1),
            **self._settings,
        )

    def _cut(self, documents: DataFrame) -> DataFrame:
        chunks = cut_documents(
            documents.select(*DOCUMENT_VERSION_COLUMNS, "body"),
            self.chunker,
            keep_empty=True,
        )
        return chunks.withColumn("content", digest(F.col("chunk_text")))

    def _reuse_or_embed(
        self, new_chunks: DataFrame, removed_entries: DataFrame
    ) -> DataFrame:
        existing_embedding = F.col("embedding")
        embedding_lookup = first_per_key(
            removed_entries, ["content"], ["doc_id"]
        ).select("content", existing_embedding)
        embedding = F.coalesce(
            existing_embedding,
            self.encoder(F.when(existing_embedding.isNull(), F.col("chunk_text"))),
        )
        return lookup_join(
            new_chunks, embedding_lookup, ["content"], "left"
        ).withColumn("embedding", embedding)

    def _entries_version(self) -> WriteId:
        """Return the write id that ties the weights, and the postings written before them, to the current entries."""
        return WriteId("entries", self.entries.version)

    def _index_keywords(self, entries: DataFrame) -> None:
        self.postings.overwrite(build_inverted_index(_select_chunks(entries)))
        self._save_weights(count_terms(self.postings.read()))

    def _save_weights(self, term_counts: DataFrame) -> None:
        self.weights.overwrite(compute_idf(term_counts), self._entries_version())


def _exclude_documents(df: DataFrame, doc_ids: MaterializedFrame | None) -> DataFrame:
    return df if doc_ids is None else lookup_join(df, doc_ids, ["doc_id"], "left_anti")


def _count_entries(entries: DataFrame) -> IndexCounts:
    is_page_start = F.col("page").isNotNull() & (F.coalesce("chunk_no", F.lit(0)) == 0)
    return IndexCounts(
        *entries.agg(F.count_if(is_page_start), F.count("chunk_no")).first()
    )


def _select_document_versions(entries: DataFrame) -> DataFrame:
    return entries.filter("coalesce(page, 0) = 0 AND coalesce(chunk_no, 0) = 0").select(
        *DOCUMENT_VERSION_COLUMNS
    )


def _select_chunks(entries: DataFrame) -> DataFrame:
    return with_chunk_ids(
        entries.filter(F.col("chunk_no").isNotNull()).drop("retired_rows")
    )
