"""Bloom filter cascade for exact set membership within a known universe of keys (Larisch et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import typed_literal, let
from wattlake.sources.scratch import MaterializedFrame, materialize

_BITS_PER_KEY = 12
_NUM_HASHES = 8


class CascadeTooLargeError(Exception):
    """The cascade would exceed its memory limit."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``. Filters with different seeds have independent false positives."""

    words: tuple[int, ...]
    seed: int

    @classmethod
    def build(cls, keys: DataFrame, n_words: int, seed: int) -> BloomFilter:
        """Build a filter from the ``key`` column. Bits are aggregated on the executors; only the final words are collected."""
        bits_df = keys.select(
            F.explode(
                F.transform(
                    _hash_indexes(),
                    lambda i: _bit_position(F.col("key"), i, seed, n_words),
                )
            ).alias("bit")
        )
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
        )
        words_by_index = dict(
            bits_df.groupBy(F.shiftright("bit", 6)).agg(F.bit_or(bit_mask)).collect()
        )
        return cls(
            tuple(words_by_index.get(word_index, 0) for word_index in range(n_words)),
            seed,
        )

    def may_contain(self, key: Column) -> Column:
        """Return whether the key may be in the filter. False positives are possible; false negatives are not."""
        words = typed_literal(list(self.words), "array<bigint>")

        def is_set(bit: Column) -> Column:
            return F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1

        return F.forall(
            _hash_indexes(),
            lambda i: let(_bit_position(key, i, self.seed, len(self.words)), is_set),
        )


def _hash_indexes() -> Column:
    return F.lit(list(range(_NUM_HASHES)))


def _bit_position(key: Column, hash_index: Column, seed: int, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), hash_index, key), 64 * n_words)


@dataclass(frozen=True)
class BloomCascade:
    """A cascade whose first level holds the member keys and each later level the previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: MaterializedFrame, universe_df: DataFrame, max_bytes: int
    ) -> BloomCascade:
        """Add levels until every ``key`` in ``members`` and ``universe_df`` is classified correctly.

        ``universe_df`` is read once. Raises ``CascadeTooLargeError`` before building a level that would take the
        cascade over ``max_bytes``.
        """
        levels: list[BloomFilter] = []
        included, excluded_df = members, universe_df
        while included.rows:
            n_words = included.rows * _BITS_PER_KEY // 64 + 1
            max_bytes -= 8 * n_words
            if max_bytes < 0:
                raise CascadeTooLargeError(
                    f"level {len(levels)} would hold {included.rows} keys"
                )
            level = BloomFilter.build(included.frame, n_words, seed=len(levels))
            false_positives_df = excluded_df.filter(level.may_contain(F.col("key")))
            if not levels:
                false_positives_df = false_positives_df.distinct().join(
                    members.for_join(), "key", "left_anti"
                )
            levels.append(level)
            included, excluded_df = materialize(false_positives_df), included.frame
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member. The first level that rejects it determines the result."""
        rejections = (
            F.when(~level.may_contain(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        )
        return F.coalesce(*rejections, F.lit(len(self.levels) % 2 == 1))
