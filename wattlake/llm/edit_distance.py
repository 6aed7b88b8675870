"""Banded bit-parallel edit distance as a column expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.llm.columns import split_chars, make_struct, array_indexes, let

# Largest edit limit for which the automaton state fits in one 64-bit word.
MAX_EDITS = 4


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of two strings' common prefix in code points, using binary search."""
    min_length = F.least(F.length(left), F.length(right))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        candidate = prefix_length + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.left(left, candidate) == F.left(right, candidate), candidate
        ).otherwise(prefix_length)

    exponents = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.least(F.aggregate(exponents, F.lit(0), extend_prefix), min_length)


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, or null if it exceeds ``limit``."""
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"the limit must be between 0 and {MAX_EDITS}")

    def strip_prefix_and_reverse(pair: Column) -> Column:
        return let(
            common_prefix_length(pair.left, pair.right) + 1,
            lambda start: make_struct(
                **{
                    side: F.reverse(F.substr(pair[side], start))
                    for side in ("left", "right")
                }
            ),
        )

    stripped = let(
        let(make_struct(left=left, right=right), strip_prefix_and_reverse),
        strip_prefix_and_reverse,
    )
    char_arrays = let(
        stripped,
        lambda pair: make_struct(
            left=split_chars(pair.left), right=split_chars(pair.right)
        ),
    )
    distance = let(
        char_arrays,
        lambda pair: _run_levenshtein_automaton(pair.left, pair.right, limit),
    )
    return F.when(F.abs(F.length(left) - F.length(right)) <= limit, distance)


def _run_levenshtein_automaton(left: Column, right: Column, limit: int) -> Column:
    """Run the Levenshtein automaton of ``left`` (Wu and Manber, 1992) on ``right``, restricted to the diagonal band.

    The state is one 64-bit word with a row of bits per edit count. Each bit represents a diagonal, i.e. the offset of
    the position in ``left`` from the position in ``right``. A padding bit separates the rows.
    """
    row_width = 2 * limit + 2
    row_start_mask = sum(1 << (edits * row_width) for edits in range(limit + 1))
    band_mask = row_start_mask * ((1 << (row_width - 1)) - 1)

    def apply_deletions(state: Column) -> Column:
        shifted = (
            F.shiftleft(state, deletions * (row_width + 1))
            for deletions in range(limit + 1)
        )
        return reduce(Column.bitwiseOR, shifted).bitwiseAND(band_mask)

    def step(state: Column, position: Column) -> Column:
        match_mask = sum(
            F.when(
                F.get(left, position + (bit - limit)) == F.get(right, position),
                row_start_mask << bit,
            ).otherwise(0)
            for bit in range(row_width - 1)
        )
        reachable = apply_deletions(state)
        substituted = F.shiftleft(reachable, row_width)
        inserted = F.shiftleft(reachable, row_width - 1)
        next_state = (
            reachable.bitwiseAND(match_mask).bitwiseOR(substituted).bitwiseOR(inserted)
        )
        return F.when(state == 0, state).otherwise(next_state.bitwiseAND(band_mask))

    def extract_distance(state: Column) -> Column:
        diagonal = limit + F.size(left) - F.size(right)
        reachable = apply_deletions(state)
        return F.coalesce(
            *(
                F.when(F.getbit(reachable, diagonal + n * row_width) == 1, n)
                for n in range(limit + 1)
            )
        )

    return F.aggregate(
        array_indexes(right), F.lit(1 << limit).cast("long"), step, extract_distance
    )
