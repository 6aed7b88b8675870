"""Tests that tasks process any input in bounded sub-batches without dropping rows. All texts are synthetic."""

import tracemalloc
from inspect import isgeneratorfunction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame
from wattlake.functions.pieces import iter_batches
from wattlake.functions.vectors import to_matrix
from wattlake.models.encoders import LearnedEncoder, hashed_vectors, hashing_encoder
from wattlake.operators import dense
from wattlake.operators.blocks import brute_force_search, search_by_cell
from wattlake.operators.chunking import Chunker
from wattlake.plans.vector_store import VectorStore
from wattlake.schemas import STORED_CHUNK_SCHEMA
from wattlake.sources.scratch import materialize

MB = 1024 * 1024


def points(spark, count, dim=384):
    """Return collinear vectors in a single partition, so they arrive as one batch."""
    return spark.range(count, numPartitions=1).withColumn(
        "embedding", F.array_repeat(F.col("id").cast("float"), dim)
    )


def make_size_limited_kernel(max_bytes, kernel=None):
    """Return a kernel that fails its task if either input exceeds ``max_bytes``."""
    base_kernel = kernel or dense.make_knn_kernel(1)

    def size_limited_kernel(queries, items):
        if max(queries.nbytes, items.nbytes) > max_bytes:
            raise MemoryError(
                f"{queries.num_rows} queries met {items.num_rows} items at once"
            )
        return base_kernel(queries, items)

    return size_limited_kernel


def measure_peak_bytes(monkeypatch, transform, batch):
    """Return the peak Python and NumPy memory usage while the UDF behind ``transform`` processes one batch."""
    monkeypatch.setattr(
        F, "arrow_udf", lambda return_type: lambda func: lambda column: func
    )
    udf_func = transform(F.col("text"))
    tracemalloc.start()
    try:
        results = (
            udf_func([batch]) if isgeneratorfunction(udf_func) else [udf_func(batch)]
        )
        assert sum(map(len, results)) == len(batch)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_iter_batches_preserves_rows_and_order():
    texts = ["a"] * 50 + ["b" * 500, None] + ["c" * 30] * 20
    batches = list(iter_batches(pa.array(texts), max_rows=8, max_bytes=100))
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert all(
        len(batch) == 1 or (1 < len(batch) <= 8 and batch.nbytes <= 100)
        for batch in batches
    )
    assert not list(iter_batches(pa.array([], pa.string()), max_rows=8, max_bytes=100))


def test_brute_force_search_bounds_query_and_item_batch_sizes(spark):
    def rank_matches(matches_df):
        return dense.rank_by_distance(
            matches_df.toDF("query", "item", "distance"), "query", "item", 1
        )

    result_df = brute_force_search(
        materialize(points(spark, 2000)),
        points(spark, 3000),
        make_size_limited_kernel(2 * MB),
        rank_matches,
    )
    assert_rows_equal(result_df, [(i, 1, i, 0.0) for i in range(2000)])


@pytest.mark.parametrize("broadcast", [True, False])
def test_search_by_cell_bounds_query_batch_size_for_hot_cells(spark, broadcast):
    queries_df, items_df = (
        points(spark, count).withColumn("cell", F.col("id") % 2) for count in (4000, 10)
    )
    result_df = search_by_cell(
        queries_df,
        materialize(items_df) if broadcast else items_df,
        make_size_limited_kernel(2 * MB),
    )
    nearest_ids = [min(i, 8 + i % 2) for i in range(4000)]
    assert_rows_equal(
        result_df,
        [(i, item, 384.0 * (i - item) ** 2) for i, item in enumerate(nearest_ids)],
    )


def test_embedding_full_batch_has_bounded_memory_overhead(spark, monkeypatch):
    texts = [f"valve{i}" + " pump pipe" * 40 for i in range(10_000)]
    assert measure_peak_bytes(monkeypatch, hashing_encoder, pa.array(texts)) < 30 * MB
    learned_encoder = LearnedEncoder(["pump"], np.ones((8, 384)))
    assert (
        measure_peak_bytes(
            monkeypatch, learned_encoder, pa.array([text.split() for text in texts])
        )
        < 30 * MB
    )


def test_batched_store_embeddings_match_unbatched_embeddings(spark, lake):
    texts = [f"valve{i % 1500} pump" for i in range(2500)] + ["pipe " * 120_000 + "end"]
    store = VectorStore(spark, lake.path("store"))
    store.rebuild_from(
        frame(
            spark,
            STORED_CHUNK_SCHEMA,
            [(n, "guide", n, text, None) for n, text in enumerate(texts)],
        )
    )
    embeddings = to_matrix(
        store.chunks.read().toArrow().sort_by("chunk_id")["embedding"]
    )
    assert np.array_equal(embeddings, hashed_vectors(texts).astype(np.float32))


def test_chunking_full_batch_has_bounded_peak_memory(spark, monkeypatch):
    pages = pa.array([("pump " * 80 + "\n\n") * 3] * 10_000)
    assert measure_peak_bytes(monkeypatch, Chunker(), pages) < 4 * MB


def test_batched_chunking_keeps_chunks_aligned_with_pages(spark):
    pages = [f"valve{i} pump pipe" if i % 7 else None for i in range(2500)]
    fine_chunker = Chunker(12, 4)
    coarse_chunker = Chunker()
    pages_df = frame(spark, "page string", zip(pages)).coalesce(1)
    result_df = pages_df.select(
        "page",
        fine_chunker(F.col("page")).alias("fine"),
        coarse_chunker(F.col("page")).alias("coarse"),
    )
    assert_rows_equal(
        result_df,
        [
            (page, fine_chunker.split(page or ""), coarse_chunker.split(page or ""))
            for page in pages
        ],
    )
