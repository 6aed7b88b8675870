"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, and the resulting word stream is split into fixed-size blocks up to
the source's target. The unit interval is divided among the sources in proportion to their block counts. Slot n is
assigned to the source whose interval contains ``frac(n * golden_ratio)``, and a source's k-th slot gets its k-th block.
Any contiguous range of the schedule therefore matches the target proportions to within a few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.columns import (
    WORD_PATTERN,
    typed_literal,
    make_struct,
    null_to_empty,
    int_div,
)
from wattlake.llm.rows import document_key, apply_copy_counts
from wattlake.operators.ordered import group_sum, with_window_columns, running_sum
from wattlake.operators.skew import detect_skew, lookup_join
from wattlake.session import get_shuffle_partitions
from wattlake.sources.scratch import MaterializedFrame, materialize

Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_BITS = 40
# Fractional part of the golden ratio, in units of 2 ** -128.
_GOLDEN_RATIO_STEP = (math.isqrt(5 << 256) - (1 << 128)) // 2
# All gaps between the first n golden-ratio points are below 2 / n, so two slots per block give every block a slot.
_SLOTS_PER_BLOCK = 2


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan returned by ``plan_mix``."""

    _docs: DataFrame
    _sized: DataFrame
    _pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return the training schedule, with one row per document segment.

        A segment covers ``n_words`` words from ``first_word`` and is placed at ``offset`` in the block for ``slot``.
        Only a source's last block can be partial. Some slots near the end are unused.
        """
        return self._pieces.select(
            "slot",
            "offset",
            "origin.source",
            "document.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` for each input row."""
        return self._with_taken().select(
            "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows unchanged, each repeated as many times as it is sampled.

        Texts are never truncated: the document that straddles a source's target counts if at least half is sampled.
        """
        num_copies = F.round(F.try_divide("taken", "size")).cast("long")
        counts_df = (
            self._with_taken()
            .groupBy("document")
            .agg(F.count("*").alias("found"), F.sum(num_copies).alias("wanted"))
        )
        return apply_copy_counts(
            self._docs,
            document_key("text", "source"),
            materialize(counts_df.filter(F.col("wanted") > 0)),
        )

    def _with_taken(self) -> DataFrame:
        sampled_words_df = self._pieces.groupBy("number").agg(
            F.sum("n_words").alias("taken")
        )
        return self._sized.join(sampled_words_df, "number", "left").fillna(0, ["taken"])


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated by weight across ``source`` values.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a sequence cycled over
    the sources in code point order. Each source is read at most ``max_epochs`` times, and any shortfall is
    redistributed to the other sources by weight. Each source contributes its target rounded to the nearest word. The
    mix is deterministic for a given ``seed``.

    Null is treated as a separate source and sorts last. Null or blank texts have size 0 and are never sampled, and long
    texts can span any number of blocks. All rows count, including duplicate rows and those with null or duplicate ids.
    Empty input returns an empty mix. Only word counts go through the Spark shuffle, never the text.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or max_epochs < 1
        or block_words < 1
    ):
        raise ValueError(
            "weights and budget must not be negative, and max_epochs and block_words must be positive"
        )
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("number"),
            document_key("text", "source").alias("document"),
            make_struct(unnamed=F.col("source").isNull(), source=F.col("source")).alias(
                "origin"
            ),
            F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    source_sizes = materialize(
        doc_sizes.frame.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_targets(source_sizes, weights, budget, max_epochs).withColumn(
        "quota", F.round("target").cast("long")
    )
    targets = materialize(
        targets.withColumn(
            "blocks", int_div(F.col("quota") + block_words - 1, block_words)
        )
    )
    doc_targets_df = lookup_join(doc_sizes, targets, ["origin"])
    segments_df = _assign_blocks(doc_targets_df, max_epochs, block_words, seed).join(
        _assign_slots(targets), ["origin", "block"]
    )
    return MixPlan(docs, doc_targets_df, segments_df)


def _compute_targets(
    source_sizes: MaterializedFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by water-filling: equal words per unit of weight, up to each source's cap.

    Sources saturate in order of ``cap / weight``. For each source, assuming all earlier ones are saturated gives a
    lower bound on the fill level. The bound is exact for the first unsaturated source, so the level is their maximum.
    """
    global_profile = detect_skew(source_sizes, [])
    if isinstance(weights, Mapping):
        weight_map = typed_literal(
            {name: weight for name, weight in weights.items() if name is not None},
            "map<string, double>",
        )
        source_weight = F.when(F.col("origin.unnamed"), weights.get(None)).otherwise(
            F.try_element_at(weight_map, "origin.source")
        )
        weighted_df = source_sizes.frame.withColumn(
            "weight", F.coalesce(source_weight, F.lit(0.0))
        )
    else:
        ranked_df = with_window_columns(
            source_sizes, global_profile, ["origin"], rank=running_sum(F.lit(1))
        )
        weight_cycle = typed_literal(list(weights), "array<double>")
        weighted_df = ranked_df.withColumn(
            "weight", weight_cycle[(F.col("rank") - 1) % len(weights)]
        )

    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    cumulative_df = with_window_columns(
        weighted_df,
        global_profile,
        [weight == 0, F.try_divide(cap, weight), "origin"],
        caps=running_sum(cap),
        weights=running_sum(weight),
        all_weights=group_sum(weight),
        all_words=group_sum(F.col("source_size")),
    )
    remaining_words = budget * F.col("all_words") - (F.col("caps") - cap)
    remaining_weight = F.col("all_weights") - (F.col("weights") - weight)
    fill_level = (
        cumulative_df.agg(
            F.max(F.when(weight > 0, F.try_divide(remaining_words, remaining_weight)))
        ).first()[0]
        or 0.0
    )
    return weighted_df.select(
        "origin",
        "source_size",
        F.least(cap.cast("double"), weight * fill_level).alias("target"),
    )


def _assign_blocks(
    doc_targets_df: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them at ``block`` boundaries, returning one row per segment."""
    epochs = F.sequence(
        F.lit(0), int_div(F.col("quota") - 1, F.col("source_size")).cast("int")
    )
    doc_epochs_df = doc_targets_df.filter(
        (F.col("size") > 0) & (F.col("quota") > 0)
    ).withColumn("epoch", F.explode(epochs))
    shuffle_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "epoch", "document"), 64 - _SHUFFLE_BITS
    )
    shuffled_df = doc_epochs_df.withColumn(
        "draw", F.shiftleft(F.col("epoch").cast("long"), _SHUFFLE_BITS) + shuffle_key
    )
    offsets_df = _add_prefix_sum(
        shuffled_df,
        F.col("size"),
        ["draw", "document", "number"],
        max_epochs << _SHUFFLE_BITS,
    )

    start = F.col("before")
    end = F.least(F.col("before") + F.col("size"), "quota")
    block_ids = F.sequence(int_div(start, block_words), int_div(end - 1, block_words))
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        offsets_df.filter(start < end)
        .withColumn("block", F.explode(block_ids))
        .withColumn("offset", segment_start - block_start)
        .withColumn("first_word", segment_start - start)
        .withColumn("n_words", F.least(end, block_start + block_words) - segment_start)
    )


def _assign_slots(targets: MaterializedFrame) -> DataFrame:
    """Assign each ``slot`` to a source, with its zero-based rank among that source's slots as ``block``."""
    spark = targets.frame.sparkSession
    total_blocks = targets.frame.agg(F.sum("blocks")).first()[0] or 0
    intervals_df = with_window_columns(
        targets,
        detect_skew(targets, []),
        ["origin"],
        upper=running_sum(F.col("blocks")),
    )
    intervals_df = intervals_df.filter(F.col("blocks") > 0).withColumn(
        "lower", F.col("upper") - F.col("blocks")
    )
    # Use about one bin per source to turn the range join on cumulative weights into an equi-join.
    bin_width = total_blocks // max(1, targets.rows) + 1
    bin_ids = F.sequence(
        int_div(F.col("lower"), bin_width), int_div(F.col("upper") - 1, bin_width)
    )
    binned_intervals = targets.derive(
        intervals_df.select(
            "origin", "lower", "upper", F.explode(bin_ids).alias("cell")
        ),
        growth=2,
    )

    points_df = spark.range(_SLOTS_PER_BLOCK * total_blocks).select(
        F.col("id").alias("slot"),
        F.floor(_golden_ratio_fraction(F.col("id")) * total_blocks).alias("point"),
    )
    candidates_df = lookup_join(
        points_df.withColumn("cell", int_div(F.col("point"), bin_width)),
        binned_intervals,
        ["cell"],
    )
    matched_df = candidates_df.filter(
        (F.col("lower") <= F.col("point")) & (F.col("point") < F.col("upper"))
    )
    ranked_df = _add_prefix_sum(
        matched_df.select("origin", "slot"),
        F.lit(1),
        ["slot"],
        _SLOTS_PER_BLOCK * total_blocks,
    )
    return ranked_df.withColumnRenamed("before", "block")


def _golden_ratio_fraction(number: Column) -> Column:
    """Compute ``frac(number * golden_ratio)``, splitting ``number`` into 20-bit limbs to limit floating-point error."""
    partial_products = (
        F.shiftright(number, shift).bitwiseAND((1 << 20) - 1)
        * ((_GOLDEN_RATIO_STEP << shift) % (1 << 128) / (1 << 128))
        for shift in (0, 20, 40)
    )
    return sum(partial_products) % 1


def _add_prefix_sum(
    df: DataFrame, value: Column, order: Sequence[str], key_range: int
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each source as ``before``.

    Assumes the first ``order`` key is uniformly distributed in ``[0, key_range)``. Equal-width ranges of that key then
    split a source of any size into balanced buckets, and only the bucket totals are processed in a single task.
    """
    bucketed_df = df.withColumn(
        "slice",
        int_div(
            F.col(order[0]),
            key_range // (4 * get_shuffle_partitions(df.sparkSession)) + 1,
        ),
    )
    bucket_totals_df = bucketed_df.groupBy("origin", "slice").agg(
        F.sum(value).alias("total")
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy("origin").orderBy("slice")
    ) - F.col("total")
    bucket_offsets_df = bucket_totals_df.select(
        "origin", "slice", bucket_offset.alias("carried")
    )
    local_prefix_sum = (
        F.sum(value).over(Window.partitionBy("origin", "slice").orderBy(*order)) - value
    )
    result_df = bucketed_df.join(bucket_offsets_df, ["origin", "slice"]).withColumn(
        "before", F.col("carried") + local_prefix_sum
    )
    return result_df.drop("slice", "carried")
