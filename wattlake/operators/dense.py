"""Exact search by squared Euclidean distance, and the health of a vector store."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import digest
from wattlake.functions.vectors import (
    is_valid_vector,
    is_zero_vector,
    squared_distances,
    squared_norms,
    to_matrix,
)
from wattlake.operators.blocks import (
    SCORE_DECIMALS,
    Kernel,
    Matches,
    quantize_scores,
    brute_force_search,
)
from wattlake.operators.ordered import top_k
from wattlake.schemas import EMBEDDING_SIZE
from wattlake.sources.scratch import FrameLike, materialize

_MATRIX_CELLS = 1_000_000
_RELATIVE_ERROR_BOUND = 1e-13
_ERROR_TOLERANCE = 1e-11


def filter_valid_vectors(
    rows: DataFrame, id_column: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """The ``id`` and ``embedding`` of rows whose vector can be searched."""
    return rows.filter(is_valid_vector(F.col("embedding"), size)).select(
        F.col(id_column).alias("id"), "embedding"
    )


def make_knn_kernel(k: int, exact: bool = True) -> Kernel:
    """Finds each query's ``k`` nearest items by matrix products, and measures only those term by term.

    If ``exact``, the lower id wins among equals. Otherwise near ties fall either way, in about half the time.
    """

    def nearest(queries: pa.Table, items: pa.Table) -> Matches:
        asked = to_matrix(queries["embedding"])
        stored = to_matrix(items["embedding"])
        choose = (_make_exact_selector if exact else _make_approximate_selector)(
            stored, min(k, len(stored))
        )
        step = max(1, _MATRIX_CELLS // len(stored))
        chosen = np.vstack(
            [
                choose(asked[first : first + step])
                for first in range(0, len(asked), step)
            ]
        )
        asking = np.repeat(np.arange(len(asked)), chosen.shape[1])
        found = chosen.ravel()
        return asking, found, _exact_squared_distances(asked, asking, stored, found)

    return nearest


def _make_exact_selector(
    stored: np.ndarray, k: int
) -> Callable[[np.ndarray], np.ndarray]:
    def choose(asked: np.ndarray) -> np.ndarray:
        ranks = quantize_scores(_stable_distances(asked, stored, k))
        cut = _kth_lowest(ranks, k)
        nearer, tied = ranks < cut, ranks == cut
        places_left = k - nearer.sum(axis=1, keepdims=True)
        chosen = nearer | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= places_left))
        return np.flatnonzero(chosen).reshape(-1, k) % len(stored)

    return choose


def _make_approximate_selector(
    stored: np.ndarray, k: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Single precision is enough once the vectors are moved to the middle of the items."""
    middle = stored.mean(axis=0)
    near = np.subtract(stored, middle, out=np.empty(stored.shape, np.float32))

    def choose(asked: np.ndarray) -> np.ndarray:
        distances = squared_distances((asked - middle).astype(np.float32), near)
        return np.argpartition(distances, k - 1, axis=1)[:, :k].copy()

    return choose


def _stable_distances(asked: np.ndarray, stored: np.ndarray, k: int) -> np.ndarray:
    """The product blurs small distances between long vectors; there, all contenders are measured again."""
    distances = squared_distances(asked, stored)
    error = _RELATIVE_ERROR_BOUND * squared_norms(asked)[:, None]
    if error.max() > _ERROR_TOLERANCE:
        asking, found = np.nonzero(
            distances <= _kth_lowest(distances, k) + 2 * error + 10.0**-SCORE_DECIMALS
        )
        distances[asking, found] = _exact_squared_distances(
            asked, asking, stored, found
        )
    return distances


def _kth_lowest(values: np.ndarray, k: int) -> np.ndarray:
    return np.partition(values, k - 1, axis=1)[:, [k - 1]]


def _exact_squared_distances(
    asked: np.ndarray, asking: np.ndarray, stored: np.ndarray, found: np.ndarray
) -> np.ndarray:
    pieces = np.array_split(
        np.arange(len(asking)), len(asking) * asked.shape[1] // _MATRIX_CELLS + 1
    )
    return np.concatenate(
        [squared_norms(asked[asking[piece]] - stored[found[piece]]) for piece in pieces]
    )


def rank_by_distance(hits: DataFrame, asker: str, found: str, k: int) -> DataFrame:
    """Keep and number each asker's ``k`` nearest hits as ``hit_rank``, the lower id among equals."""
    ranked = top_k(
        hits, [asker], [F.round("distance", SCORE_DECIMALS), found], k, "hit_rank"
    )
    return ranked.select(asker, "hit_rank", found, "distance")


def find_nearest_chunks(
    questions: FrameLike, chunks: DataFrame, k: int = 5, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Each question's ``k`` nearest chunks, without moving the store. Unusable vectors take no part."""
    questions = materialize(questions, "query_id", "embedding")
    asked = questions.derive(filter_valid_vectors(questions.frame, "query_id", size))

    def rank(matches: DataFrame) -> DataFrame:
        return rank_by_distance(
            matches.toDF("query_id", "chunk_id", "distance"), "query_id", "chunk_id", k
        )

    return brute_force_search(
        asked, filter_valid_vectors(chunks, "chunk_id", size), make_knn_kernel(k), rank
    )


def audit_store(chunks: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """For each source, how many chunks are stored repeatedly, lack text, or have a vector that search cannot use."""
    text = F.col("chunk_text")
    usable = is_valid_vector(F.col("embedding"), size)
    faults = {
        "no_text": text.isNull() | (text == ""),
        "bad_vectors": ~usable,
        "zero_vectors": usable & is_zero_vector(F.col("embedding")),
    }
    contents = chunks.groupBy("source_path", "page", digest(text)).agg(
        F.count("*").alias("copies"),
        *(F.count_if(fault).alias(name) for name, fault in faults.items()),
    )
    return contents.groupBy("source_path").agg(
        F.sum("copies").alias("chunks"),
        F.sum(F.col("copies") - 1).alias("repeated_chunks"),
        *(F.sum(name).alias(name) for name in faults),
    )
