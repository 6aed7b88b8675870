"""Pairwise comparison of nodes that share a key, run within tasks in bounded-size tiles without materializing pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.batches import map_rows
from wattlake.operators.skew import lookup_join, min_slice_rows
from wattlake.session import get_shuffle_partitions
from wattlake.sources.scratch import materialize

TILE_SIDE = 256

TileComparator = Callable[[int, list[tuple], Iterator[tuple]], Iterable[tuple]]


def node_slice_id(num_slices: Column) -> Column:
    """Hash ``node`` into one of ``num_slices`` slices. Nodes in one slice mostly stay together at other slice counts."""
    return F.shiftright(F.shiftrightunsigned(F.xxhash64("node"), 33) * num_slices, 31)


def compare_in_tiles(
    candidates: DataFrame,
    node_attributes: DataFrame,
    comparator: TileComparator,
    schema: str,
) -> DataFrame:
    """Compare each visitor (probe side) once with each host (build side) of the same key, and return the output rows.

    ``candidates`` has ``key``, ``node`` and ``is_host``. ``comparator`` receives the key, the ``node_attributes`` of a
    tile's hosts as a list, and those of its visitors as an iterator. A key with many rows on either side is split
    across a grid of tiles.
    """
    spark = candidates.sparkSession
    tile_side = min(TILE_SIDE, min_slice_rows(spark))
    materialized = materialize(candidates)
    is_host = F.col("is_host")
    grid_sizes = materialized.frame.groupBy("key").agg(
        F.ceil(F.count_if(is_host) / tile_side).alias("rows"),
        F.ceil(F.count_if(~is_host) / tile_side).alias("columns"),
    )
    with_grid_sizes = lookup_join(
        materialized,
        grid_sizes.filter(F.col("rows") * F.col("columns") > 1),
        ["key"],
        "left",
    )
    num_rows = F.coalesce("rows", F.lit(1))
    num_cols = F.coalesce("columns", F.lit(1))
    row_index = node_slice_id(num_rows)
    col_index = node_slice_id(num_cols)
    row_tiles = F.sequence(row_index * num_cols, (row_index + 1) * num_cols - 1)
    col_tiles = F.sequence(col_index, num_rows * num_cols - 1, num_cols)
    tiled = with_grid_sizes.join(node_attributes, "node").select(
        "key",
        F.explode(F.when(is_host, row_tiles).otherwise(col_tiles)).alias("tile"),
        is_host,
        *node_attributes.columns,
    )

    def process_partition(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, _), tile_rows in groupby(partition_rows, itemgetter(0, 1)):
            hosts = []
            for is_host_group, group_rows in groupby(tile_rows, itemgetter(2)):
                if is_host_group:
                    hosts = [row[3:] for row in group_rows]
                elif hosts:
                    yield from comparator(key, hosts, (row[3:] for row in group_rows))

    partitioned = tiled.repartition(get_shuffle_partitions(spark), "key", "tile")
    return map_rows(
        partitioned.sortWithinPartitions("key", "tile", is_host.desc()),
        process_partition,
        schema,
    )
