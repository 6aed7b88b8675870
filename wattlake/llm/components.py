"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.skew import lookup_join
from wattlake.sources.scratch import MaterializedFrame, materialize


def connected_components(edges_df: DataFrame) -> MaterializedFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots get no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star, which takes a number of iterations roughly logarithmic in the path length. Each iteration is
    materialized to shared storage. Neighbors are aggregated rather than collected, so node degree is unbounded.
    """
    edges = _orient_edges(edges_df)
    while edges.rows:
        undirected_df = edges.frame.union(edges.frame.select("root", "node"))
        stats_df = undirected_df.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("degree")
        )
        internal_nodes = materialize(
            stats_df.filter(
                (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
            ).select("node", "lowest")
        )
        if not internal_nodes.rows:
            break
        large_star_df = lookup_join(
            edges,
            internal_nodes.derive(
                internal_nodes.frame.withColumnRenamed("node", "root")
            ),
            ["root"],
            "left",
        )
        large_star_df = large_star_df.select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        min_root_df = large_star_df.groupBy("node").agg(F.min("root").alias("lowest"))
        edges = _orient_edges(
            large_star_df.join(min_root_df, "node")
            .select("root", "lowest")
            .union(min_root_df)
        )
    return edges


def _orient_edges(edges_df: DataFrame) -> MaterializedFrame:
    pairs_df = edges_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return materialize(
        pairs_df.select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        ).distinct()
    )
