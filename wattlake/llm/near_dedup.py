"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets collapse into one node. Nodes whose signatures match on a chunk, within the
allowed number of mismatches, share a bucket. The first pass compares each bucket member with a single hub node, which
connects a duplicate cluster of any size in linear time. The second pass compares members of different components in
the buckets that still span several, so no edge that could change a component is missed. Each comparison has two steps:
candidates are filtered by signature distance, then verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.batches import map_rows
from wattlake.llm.columns import make_struct, null_to_empty
from wattlake.llm.components import connected_components
from wattlake.llm.minhash import MinHasher
from wattlake.llm.rows import DOCUMENT_KEY, document_key, apply_copy_counts
from wattlake.llm.tiles import TILE_SIDE, compare_in_tiles, node_slice_id
from wattlake.operators.skew import detect_skew, lookup_join, salted_join
from wattlake.session import get_shuffle_partitions
from wattlake.sources.scratch import (
    MaterializedFrame,
    materialize_and_clean_up,
    materialize,
)

# The low bits of a routing key hold the index of the signature part it was derived from.
_PART_BITS = 12
_KEY_AND_NODE_BYTES = 64


def find_near_duplicates(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased word shingles is at least the hasher's
    threshold. ``component_id`` is the smallest id in the connected component, and rows with that id are ``kept``.

    Texts are never truncated. A text that is null or has no words is never linked. Links depend only on the text, so
    duplicate rows share a component, while different texts with the same id may not. ``component_id`` is null only if
    every id in the component is null. Other columns are ignored. Empty input produces empty output.
    """
    doc_id = F.col("document.doc_id")
    component_id = F.col("owner.doc_id")
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _find_representatives(docs, hasher)
    ).frame.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with its columns unchanged.

    Ties between rows with the smallest id are broken by content hash. All rows without words are kept.
    """

    def compute_copy_counts() -> DataFrame:
        representatives = _find_representatives(docs, hasher).filter(
            F.col("document") == F.col("owner")
        )
        target_count = F.when(F.max("n_shingles") > 0, 1).otherwise(F.count("*"))
        return representatives.groupBy("document").agg(
            F.count("*").alias("found"), target_count.alias("wanted")
        )

    return apply_copy_counts(
        docs,
        document_key(),
        materialize_and_clean_up(docs.sparkSession, compute_copy_counts),
    )


def _find_representatives(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and ``owner``, the smallest key in its component."""
    texts = docs.select(
        document_key().alias("document"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    schema = f"document {DOCUMENT_KEY}, n_shingles long, digest binary, signature array<bigint>"
    sketches = materialize(
        map_rows(texts, partial(_compute_signatures, hasher=hasher), schema)
    ).frame
    shingle_sets = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("document").alias("document"),
            F.first("signature").alias("signature"),
            F.count("*").alias("rows"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    ).frame

    labeled_nodes = _add_component_id(
        shingle_sets.drop("signature"), _find_roots(shingle_sets, texts, hasher)
    )
    components = labeled_nodes.groupBy("component").agg(
        F.min("document").alias("owner"), F.sum("rows").alias("members")
    )
    digest_owners = lookup_join(
        labeled_nodes, components.filter(F.col("members") > 1), ["component"]
    ).select("digest", "owner")
    joined = lookup_join(sketches.drop("signature"), digest_owners, ["digest"], "left")
    return joined.select(
        "document", "n_shingles", F.coalesce("owner", "document").alias("owner")
    )


def _compute_signatures(rows: Iterator[tuple], hasher: MinHasher) -> Iterator[tuple]:
    for document, text in rows:
        shingles = hasher.shingles(text)
        signature = hasher.signature(shingles) if len(shingles) else None
        yield document, len(shingles), xxhash.xxh3_128_digest(shingles), signature


def _add_component_id(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


def _find_roots(
    shingle_sets: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    bucket_members = materialize(_find_candidate_buckets(shingle_sets, hasher)).frame
    node_hubs = materialize(_assign_hubs(bucket_members)).frame
    families = node_hubs.groupBy("node", "weight").agg(
        F.max("hub").node.alias("family")
    )
    nodes = materialize(shingle_sets.join(families, "node").drop("digest", "rows"))
    node_keys = MaterializedFrame(
        nodes.frame.select("document", "node"),
        nodes.rows,
        nodes.rows * _KEY_AND_NODE_BYTES,
    )
    node_texts = materialize(
        texts.join(node_keys.for_join(), "document").select("node", "text").distinct()
    ).frame

    hub_candidates = node_hubs.select(
        F.col("hub.node").alias("key"),
        "node",
        (F.col("node") == F.col("hub.node")).alias("is_host"),
    )
    singletons = nodes.frame.withColumns(
        {"component": F.col("node"), "block": F.col("node")}
    )
    roots = connected_components(
        _find_component_edges(
            hub_candidates, singletons, node_texts, hasher, routed=False
        )
    ).frame

    blocked_nodes = materialize(
        _assign_blocks(_add_component_id(nodes.frame, roots))
    ).frame
    cross_edges = materialize(
        _find_component_edges(
            _find_cross_component_candidates(bucket_members, blocked_nodes),
            blocked_nodes,
            node_texts,
            hasher,
            routed=True,
        )
    )
    return (
        connected_components(roots.union(cross_edges.frame)).frame
        if cross_edges.rows
        else roots
    )


def _find_candidate_buckets(shingle_sets: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return the ``key``, ``route`` and ``node`` of each member of every bucket with more than one member.

    Buckets that match on a whole part of their chunk have mostly the same members, so they share a routing key
    (``route``) and each member is shuffled to it only once.
    """

    def build_bucket_entry(mask: int) -> Column:
        part = hasher.part_under(mask)
        symbols = F.col("symbols")
        route = F.shiftleft(
            F.xxhash64(symbols.bitwiseAND(hasher.parts[part])), _PART_BITS
        )
        key = F.xxhash64("chunk", F.lit(mask), symbols.bitwiseAND(mask))
        return make_struct(
            key=key, route=route + F.col("chunk") * len(hasher.parts) + part
        )

    # Each signature explodes into over a hundred rows, so use smaller partitions than the file scan would produce.
    signatures = shingle_sets.select("node", "signature").repartition(
        get_shuffle_partitions(shingle_sets.sparkSession), "node"
    )
    chunks = signatures.select(
        "node", F.posexplode("signature").alias("chunk", "symbols")
    )
    entries = chunks.select(
        "node", F.inline(F.array(*map(build_bucket_entry, hasher.masks)))
    )
    shared_buckets = entries.groupBy("key").count().filter(F.col("count") > 1)
    return lookup_join(entries, shared_buckets.select("key"), ["key"])


def _assign_hubs(bucket_members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of each of its buckets.

    The hub is the most representative member: the one with the highest ``weight``, its number of buckets.
    """
    weighted = bucket_members.join(
        bucket_members.groupBy("node").agg(F.count("*").alias("weight")), "node"
    )
    hubs = weighted.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    return (
        salted_join(weighted, hubs, detect_skew(bucket_members, ["key"]))
        .select("node", "weight", "hub")
        .distinct()
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add each node's component size as ``weight``, and its ``block``, a tile-sized subset of its ``family``.

    A family is the set of nodes with the same highest-weight hub. A node similar to one of them is likely to be
    similar to the others, so its text is shuffled only once for the whole block.
    """
    component_sizes = nodes.groupBy("component").agg(F.count("*").alias("weight"))
    block_counts = nodes.groupBy("family").agg(
        F.ceil(F.count("*") / TILE_SIDE).alias("blocks")
    )
    with_counts = lookup_join(
        lookup_join(nodes.drop("weight"), component_sizes, ["component"]),
        block_counts,
        ["family"],
    )
    return with_counts.withColumn(
        "block", F.xxhash64("family", node_slice_id(F.col("blocks")))
    )


def _find_cross_component_candidates(
    bucket_members: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the remaining candidates: in each bucket, members of smaller components probe those of larger ones."""
    rank = F.col("rank")
    ranked = bucket_members.join(
        nodes.select("node", F.struct("weight", "component").alias("rank")), "node"
    )
    rank_bounds = ranked.groupBy("key").agg(
        F.min(rank).alias("lightest"), F.max(rank).alias("heaviest")
    )
    cross_members = salted_join(
        ranked,
        rank_bounds.filter(F.col("lightest") != F.col("heaviest")),
        detect_skew(bucket_members, ["key"]),
    )
    roles = F.array(
        F.when(F.max(rank > F.col("lightest")), True),
        F.when(F.max(rank < F.col("heaviest")), False),
    )
    roles_by_route = cross_members.groupBy(F.col("route").alias("key"), "node").agg(
        roles.alias("roles")
    )
    return roles_by_route.select(
        "key", "node", F.explode(F.array_compact("roles")).alias("is_host")
    )


def _find_component_edges(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    hasher: MinHasher,
    routed: bool,
) -> DataFrame:
    """Return enough edges to connect all components that have similar nodes among the candidates."""
    sketches = nodes.select(
        "node", "weight", "component", "block", "n_shingles", "signature"
    )
    candidate_filter = partial(_filter_candidates, hasher=hasher, routed=routed)
    visitors = materialize(
        compare_in_tiles(
            candidates, sketches, candidate_filter, "key long, node long"
        ).distinct()
    ).frame
    hosts = nodes.select(F.col("block").alias("key"), "node").join(
        visitors.select("key").distinct(), "key"
    )
    block_candidates = hosts.withColumn("is_host", F.lit(True)).unionByName(
        visitors.withColumn("is_host", F.lit(False))
    )
    node_attributes = texts.join(nodes.select("node", "component"), "node")
    return compare_in_tiles(
        block_candidates,
        node_attributes,
        partial(_verify_candidates, hasher=hasher),
        "visitor long, host long",
    )


def _filter_candidates(
    key: int,
    hosts: list[tuple],
    visitors: Iterator[tuple],
    hasher: MinHasher,
    routed: bool,
) -> Iterator[tuple]:
    """Yield ``(block, node)`` for each block in which a visitor has a candidate match.

    A candidate is a host in a higher-ranked component whose shingle count and signature are close enough. A pair can
    share many routing keys, so when ``routed`` is set only the first of them emits it.
    """
    _, weights, components, blocks, sizes, signatures = map(np.array, zip(*hosts))
    symbols = hasher.symbols(signatures)
    for node, weight, component, _, size, signature in visitors:
        ranks_higher = (weights > weight) | (
            (weights == weight) & (components > component)
        )
        eligible = np.flatnonzero(
            ranks_higher & hasher.is_similar(np.minimum(sizes, size), sizes, size)
        )
        matches = eligible[
            (symbols[eligible] != hasher.symbols(signature)).sum(axis=1)
            <= hasher.max_distance
        ]
        if routed and len(matches):
            matches = matches[
                hasher.first_shared_parts(signatures[matches], signature)
                == key % (1 << _PART_BITS)
            ]
        for block in set(blocks[matches].tolist()):
            yield block, node


def _verify_candidates(
    _: int, hosts: list[tuple], visitors: Iterator[tuple], hasher: MinHasher
) -> Iterator[tuple]:
    """Link each visitor to the hosts with similar full shingle sets, yielding one edge per already connected group."""
    shingle_sets = [hasher.shingles(text) for _, text, _ in hosts]
    components = np.array([host[2] for host in hosts])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.cumsum(sizes) - sizes
    vocab, vocab_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    for _, text, component in visitors:
        shingles = hasher.shingles(text)
        positions = np.searchsorted(vocab, shingles) % len(vocab)
        is_shared = np.zeros(len(vocab), dtype=bool)
        is_shared[positions[vocab[positions] == shingles]] = True
        is_similar = hasher.is_similar(
            np.add.reduceat(is_shared[vocab_indices], offsets), sizes, len(shingles)
        )
        for host_component in set(components[is_similar].tolist()) - {component}:
            components[components == host_component] = component
            yield component, host_component
