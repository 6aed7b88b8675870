"""Distributed byte-pair encoding (BPE) and decoding of whole documents.

Long texts are split into a power-of-two number of chunks (leaves), ignoring word boundaries. The leaves are
repartitioned, encoded in parallel, and merged pairwise as a binary tree. Texts that fit in one leaf skip the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, repeat
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.batches import map_rows
from wattlake.llm.byte_codec import ByteCodec, validate_tokenizer_definition
from wattlake.llm.columns import null_to_empty
from wattlake.llm.rows import DOCUMENT_KEY, document_key
from wattlake.session import get_shuffle_partitions
from wattlake.sources import files


class BytePairEncoder:
    """Byte-level BPE encoder and decoder that matches the ``tokenizers`` library for a given ``tokenizer.json``.

    ``path`` is a local file or a URI that Spark can read. Each leaf holds at most ``leaf_chars`` code points. Special
    tokens that appear in the text are encoded as such, but none are added automatically.
    """

    def __init__(self, spark: SparkSession, path: str, *, leaf_chars: int = 16_384):
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        definition = (
            files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
        ).decode()
        validate_tokenizer_definition(definition)
        self._tokenizer = spark.sparkContext.broadcast({"definition": definition})
        self._leaf_chars = leaf_chars

    def encode(self, docs: DataFrame, *, round_trip: bool = False) -> DataFrame:
        """Tokenize ``text`` and return ``doc_id`` and ``token_ids`` for each input row.

        ``round_trip`` also decodes the ids into a ``decoded`` column in the same pass. Null text is treated as empty,
        and invalid UTF-8 becomes replacement characters. Null ids, duplicate ids and duplicate rows are preserved.
        Other columns are ignored. Empty input returns an empty DataFrame.
        """
        schema = "doc_id long, token_ids array<int>" + (
            ", decoded string" if round_trip else ""
        )
        is_long = F.length(null_to_empty("text")) > self._leaf_chars
        columns = (
            document_key().alias("document"),
            F.make_valid_utf8(null_to_empty("text")).alias("text"),
        )
        short_df = self._map(
            docs.filter(~is_long).select(*columns),
            partial(_encode_documents, round_trip=round_trip),
            schema,
        )

        leaves_df = map_rows(
            docs.filter(is_long).select(*columns),
            partial(_split_into_leaves, leaf_chars=self._leaf_chars),
            f"document {DOCUMENT_KEY}, leaf int, text string",
        )
        repartitioned_df = leaves_df.repartition(
            get_shuffle_partitions(docs.sparkSession), "document", "leaf"
        )
        encoded_df = self._map(
            repartitioned_df.sortWithinPartitions("document", "leaf"),
            _encode_leaves,
            f"document {DOCUMENT_KEY}, copies long, leaf int, token_ids array<int>",
        )
        by_document_df = encoded_df.repartition("document").sortWithinPartitions(
            "document", "leaf"
        )
        return short_df.unionByName(
            self._map(
                by_document_df, partial(_merge_leaves, round_trip=round_trip), schema
            )
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` and return ``doc_id`` and ``text`` for each row. Null and unknown token ids are skipped."""
        ids = F.coalesce(F.array_compact("token_ids"), F.array())
        return self._map(
            encoded_df.select(F.col("doc_id").cast("long"), ids),
            _decode,
            "doc_id long, text string",
        )

    def _map(
        self, rows: DataFrame, transform: Callable[..., Iterable[tuple]], schema: str
    ) -> DataFrame:
        tokenizer = self._tokenizer

        def transform_partition(partition_rows: Iterator[tuple]) -> Iterable[tuple]:
            first_row = next(partition_rows, None)
            return (
                transform(
                    chain([first_row], partition_rows),
                    _get_cached_codec(tokenizer.value),
                )
                if first_row
                else ()
            )

        return map_rows(rows, transform_partition, schema)


def _get_cached_codec(tokenizer: dict) -> ByteCodec:
    """Return the codec, caching it in the broadcast value so a worker reuses it and its word cache across tasks."""
    if "codec" not in tokenizer:
        tokenizer["codec"] = ByteCodec(tokenizer["definition"])
    return tokenizer["codec"]


def _build_output_row(
    document: dict, ids: np.ndarray, codec: ByteCodec, round_trip: bool
) -> tuple:
    return (
        (document["doc_id"], ids, codec.decode(ids))
        if round_trip
        else (document["doc_id"], ids)
    )


def _encode_documents(
    rows: Iterator[tuple], codec: ByteCodec, round_trip: bool
) -> Iterator[tuple]:
    for document, text in rows:
        yield _build_output_row(document, codec.encode(text), codec, round_trip)


def _split_into_leaves(rows: Iterator[tuple], leaf_chars: int) -> Iterator[tuple]:
    for document, text in rows:
        num_leaves = 1 << ((len(text) - 1) // leaf_chars).bit_length()
        for leaf in range(num_leaves):
            yield document, leaf, text[
                len(text) * leaf // num_leaves : len(text) * (leaf + 1) // num_leaves
            ]


def _encode_leaves(rows: Iterator[tuple], codec: ByteCodec) -> Iterator[tuple]:
    """Encode each distinct leaf once and count its copies, since duplicate rows produce identical leaves."""
    for (document, leaf, text), duplicates in groupby(rows):
        yield document, sum(1 for _ in duplicates), leaf, codec.encode(text)


def _merge_leaves(
    rows: Iterator[tuple], codec: ByteCodec, round_trip: bool
) -> Iterator[tuple]:
    for (document, num_copies), leaves in groupby(rows, itemgetter(0, 1)):
        ids = _merge_halves([leaf_ids for *_, leaf_ids in leaves], codec)
        yield from repeat(
            _build_output_row(document, ids, codec, round_trip), num_copies
        )


def _merge_halves(leaves: Sequence[np.ndarray], codec: ByteCodec) -> np.ndarray:
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return codec.concatenate(
        _merge_halves(leaves[:middle], codec), _merge_halves(leaves[middle:], codec)
    )


def _decode(rows: Iterator[tuple], codec: ByteCodec) -> Iterator[tuple]:
    for doc_id, ids in rows:
        yield doc_id, codec.decode(ids)
