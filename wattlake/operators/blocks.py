"""Block-wise scoring of queries against stored items within a task.

A join would emit one row per query-item pair before any ranking. Instead, a kernel scores two blocks as arrays and
emits only the top items for each query, so the pairs are never materialized as rows. Both sides have an ``id`` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.functions.pieces import iter_batches
from wattlake.operators.frames import union_all
from wattlake.operators.skew import lookup_join, min_slice_rows
from wattlake.sources.scratch import (
    MaterializedFrame,
    FrameLike,
    get_broadcast_limit,
    materialize_and_clean_up,
    as_dataframe,
    materialize,
    create_scoped_broadcast,
)

# Scores are rounded to this precision for comparison, so floating-point summation order cannot change a ranking.
SCORE_DECIMALS = 6

_MAX_BLOCK_ROWS = 8192
_MIN_BLOCK_QUERIES = 8

# Input limits per kernel call; the byte limit applies to each side. Only a cell's items are passed without batching.
_KERNEL_QUERIES = 1024
_KERNEL_ITEMS = 16_384
_KERNEL_BYTES = 2 * 1024 * 1024

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
Kernel = Callable[[pa.Table, pa.Table], Matches]
"""Takes queries, and items sorted by ascending id, and returns query indices, item indices and their scores."""


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Convert scores to integer values that sort like scores rounded by Spark to ``SCORE_DECIMALS``."""
    return np.trunc(scores * 10**SCORE_DECIMALS + np.copysign(0.5, scores))


def brute_force_search(
    queries: MaterializedFrame,
    items: DataFrame,
    kernel: Kernel,
    rank: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Score every query against every item and apply ``rank`` to the matches (``query``, ``item``, ``score``).

    The items are not shuffled. The queries are broadcast, split if necessary into blocks that are small enough to
    broadcast, and the items are scanned once per block.
    """
    spark = items.sparkSession

    def search_block(block: DataFrame) -> DataFrame:
        broadcast_queries = create_scoped_broadcast(spark, block.toArrow())

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for item_batch in iter_batches(
                    pa.table(batch), _KERNEL_ITEMS, _KERNEL_BYTES
                ):
                    for matches in _apply_kernel_in_batches(
                        kernel, broadcast_queries.value, item_batch
                    ):
                        yield from matches.to_batches()

        return rank(items.mapInArrow(score_partition, _match_schema(block, items)))

    if queries.is_small:
        return search_block(queries.frame)
    return union_all(
        materialize_and_clean_up(spark, partial(search_block, block)).frame
        for block in _split_query_blocks(materialize(queries.frame))
    )


def _split_query_blocks(
    queries: MaterializedFrame, depth: int = 0
) -> Iterator[DataFrame]:
    if queries.is_small or queries.rows <= _MIN_BLOCK_QUERIES:
        yield queries.frame
        return
    blocks_by_size = (
        1.25 * queries.bytes / max(1, get_broadcast_limit(queries.frame.sparkSession))
    )
    num_blocks = math.ceil(min(blocks_by_size, queries.rows / _MIN_BLOCK_QUERIES))
    for block_idx in range(num_blocks):
        block = materialize(
            queries.frame.filter(
                F.pmod(F.xxhash64("id", F.lit(depth)), num_blocks) == block_idx
            )
        )
        yield from (
            _split_query_blocks(block, depth + 1)
            if block.rows < queries.rows
            else [block.frame]
        )


def search_by_cell(probes: DataFrame, items: FrameLike, kernel: Kernel) -> DataFrame:
    """Score queries against the items in each cell they probe, returning ``query``, ``item`` and ``score``.

    ``probes`` has one row per query and ``cell``. Items known to be small are broadcast. Otherwise the items of one
    cell must fit in a task, but its probes need not: a hot cell's items are replicated for each block of probes.
    """
    schema = _match_schema(probes, as_dataframe(items))
    if isinstance(items, MaterializedFrame) and items.is_small:
        broadcast_cells = create_scoped_broadcast(
            probes.sparkSession, dict(_group_by_cell(items.frame.toArrow()))
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cell, cell_probes in _group_by_cell(pa.table(batch)):
                    if cell in broadcast_cells.value:
                        for matches in _apply_kernel_in_batches(
                            kernel, cell_probes, broadcast_cells.value[cell]
                        ):
                            yield from matches.to_batches()

        return probes.mapInArrow(score_partition, schema)

    def score_cogroup(cell_probes: pa.Table, cell_items: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _apply_kernel_in_batches(kernel, cell_probes, cell_items)
        )

    blocks_per_cell = materialize(
        probes.groupBy("cell").agg(
            F.ceil(F.count("*") / _rows_per_block(probes)).alias("blocks")
        )
    )

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        with_block = df.withColumn("block", block).drop("blocks")
        return with_block.toDF(*with_block.columns).groupBy("cell", "block")

    probe_groups = group_by_block(
        lookup_join(probes, blocks_per_cell, ["cell"]),
        F.pmod(F.xxhash64("id"), "blocks"),
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    item_groups = group_by_block(
        as_dataframe(items).join(blocks_per_cell.for_join(), "cell"), all_blocks
    )
    return probe_groups.cogroup(item_groups).applyInArrow(score_cogroup, schema)


def _group_by_cell(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    cells = table["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    cell_ids, offsets = np.unique(cells[order], return_index=True)
    return zip(
        cell_ids.tolist(),
        (
            [table]
            if len(cell_ids) == 1
            else map(table.take, np.split(order, offsets[1:]))
        ),
    )


def _rows_per_block(df: DataFrame) -> int:
    return min(_MAX_BLOCK_ROWS, min_slice_rows(df.sparkSession))


def _match_schema(queries: DataFrame, items: DataFrame) -> StructType:
    query_id_type = queries.schema["id"].dataType
    item_id_type = items.schema["id"].dataType
    return (
        StructType()
        .add("query", query_id_type)
        .add("item", item_id_type)
        .add("score", "double")
    )


def _sort_by_id(items: pa.Table) -> pa.Table:
    id_fields = items.select(["id"]).flatten()
    order = pc.sort_indices(
        id_fields, [(name, "ascending") for name in id_fields.column_names]
    )
    return items if np.array_equal(order, np.arange(len(order))) else items.take(order)


def _apply_kernel_in_batches(
    kernel: Kernel, queries: pa.Table, items: pa.Table
) -> Iterator[pa.Table]:
    """Yield the matches for each batch of queries. Always yields at least one table."""
    items = _sort_by_id(items)
    for query_batch in (
        iter_batches(queries, _KERNEL_QUERIES, _KERNEL_BYTES)
        if queries.num_rows
        else [queries]
    ):
        yield _apply_kernel(kernel, query_batch, items)


def _apply_kernel(kernel: Kernel, queries: pa.Table, items: pa.Table) -> pa.Table:
    query_indices = item_indices = np.empty(0, dtype=np.int64)
    scores = np.empty(0)
    if queries.num_rows and items.num_rows:
        query_indices, item_indices, scores = kernel(queries, items)
    return pa.table(
        {
            "query": queries["id"].take(query_indices),
            "item": items["id"].take(item_indices),
            "score": scores,
        }
    )
