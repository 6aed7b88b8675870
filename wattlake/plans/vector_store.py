"""A persisted vector store tied to the encoder that produced its embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.text import has_token
from wattlake.models.encoders import Encoder, hashing_encoder, get_encoder_identity
from wattlake.plans.answering import QuestionAnswerer
from wattlake.plans.indexing import check_index_settings
from wattlake.sources.tables import Table


class VectorStore:
    """Chunks and their embeddings. Adding or searching with a different encoder raises ``IndexMismatchError``."""

    def __init__(
        self, spark: SparkSession, path: str, encoder: Encoder = hashing_encoder
    ):
        self.encoder = encoder
        self.chunks = Table(spark, path)
        self._identity = get_encoder_identity(spark, encoder)

    def rebuild_from(self, old_chunks: DataFrame) -> int:
        """Overwrite the store with chunks from another store, re-embedding their text.

        Chunks without tokens are dropped. The rest are deduplicated by source, page and text, keeping the highest id
        and recording the number of occurrences in ``copies``.
        """
        return self.chunks.overwrite(self._embedded(old_chunks), encoder=self._identity)

    def add(self, chunks: DataFrame) -> int:
        """Append chunks, filtering and deduplicating them as in ``rebuild_from``, but only within this batch."""
        check_index_settings(self.chunks, encoder=self._identity)
        return self.chunks.append(self._embedded(chunks), encoder=self._identity)

    def answerer(self, **settings) -> QuestionAnswerer:
        """Return a ``QuestionAnswerer`` over the current snapshot that embeds questions with the store's encoder."""
        check_index_settings(self.chunks, encoder=self._identity)
        return QuestionAnswerer(self.chunks.read(), encoder=self.encoder, **settings)

    def _embedded(self, chunks: DataFrame) -> DataFrame:
        text = F.col("chunk_text")
        grouped = chunks.filter(has_token(text)).groupBy("source_path", "page", text)
        deduplicated = grouped.agg(
            F.max("chunk_id").alias("chunk_id"), F.count("*").alias("copies")
        )
        return deduplicated.select(
            "chunk_id",
            "source_path",
            "page",
            text,
            "copies",
            self.encoder(text).alias("embedding"),
        )
