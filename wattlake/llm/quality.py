"""Document quality filtering using heuristic rules and an n-gram likelihood ratio of trusted text to the raw corpus."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import (
    WORD_PATTERN,
    typed_literal,
    make_struct,
    let,
    null_to_empty,
    words,
)
from wattlake.llm.rows import with_struct_fields, filter_without_pushdown

# Runs of ASCII punctuation are separate tokens and case is preserved, since both help distinguish spam from prose.
_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|\p{Punct}+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Log ratios are stored as integer thousandths, so per-document sums are exact and results are deterministic.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratios of trusted to raw text, per hash bucket of unigrams and bigrams.

    These are the importance weights of Xie, Santurkar, Ma and Liang (2023).
    """

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls, texts: DataFrame, *, buckets: int = 1 << 15, prior: float = 20.0
    ) -> LikelihoodRatio:
        """Fit the model by counting all n-grams in one pass. Each ``text`` is flagged ``raw``, ``trusted`` or both.

        Each bucket's trusted count is compared with its expected count under the raw distribution, with ``prior``
        added to both for smoothing. Rare n-grams therefore have little effect, and without trusted text every score is
        0. Each task shuffles at most one row per bucket.
        """
        tokenized = texts.select(
            "raw", "trusted", words(F.col("text"), _TOKEN_PATTERN).alias("tokens")
        )
        # A non-outer explode would make Spark tokenize a second time to filter out texts with no tokens.
        exploded = tokenized.select(
            "*", F.posexplode_outer("tokens").alias("at", "token")
        ).dropna(subset="at")
        bucket_ids = _ngram_buckets(
            F.get("tokens", F.col("at") - 1), F.col("token"), buckets
        )
        ngrams = exploded.select(
            "raw", "trusted", F.explode(F.array(*bucket_ids)).alias("bucket")
        )
        counts = (
            ngrams.groupBy("bucket")
            .agg(F.count_if("raw"), F.count_if("trusted"))
            .collect()
        )
        scale = sum(trusted_count for _, _, trusted_count in counts) / max(
            1, sum(raw_count for _, raw_count, _ in counts)
        )
        log_ratios = [0] * buckets
        for bucket, raw_count, trusted_count in counts:
            log_ratios[bucket] = round(
                _UNITS_PER_NAT
                * math.log((trusted_count + prior) / (raw_count * scale + prior))
            )
        return cls(tuple(log_ratios))

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams in nats, or 0 if it has none."""
        lookup_table = typed_literal(list(self.log_ratios), "array<bigint>")

        def lookup_log_ratio(token: Column, prev_token: Column) -> Column:
            unigram, bigram = _ngram_buckets(prev_token, token, len(self.log_ratios))
            return lookup_table[unigram] + lookup_table[bigram]

        def compute_mean(tokens: Column) -> Column:
            ratios = F.transform(
                tokens, lambda token, i: lookup_log_ratio(token, F.get(tokens, i - 1))
            )
            total = F.aggregate(
                ratios, F.lit(0).cast("long"), lambda acc, ratio: acc + ratio
            )
            return total / F.greatest(F.size(tokens), F.lit(1)) / (2 * _UNITS_PER_NAT)

        return let(words(text, _TOKEN_PATTERN), compute_mean)


def _ngram_buckets(
    prev_token: Column, token: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram hash buckets of a token. ``prev_token`` is null at the start of a text."""
    return F.pmod(F.hash(token), num_buckets), F.pmod(
        F.bitwise_not(F.hash(prev_token, token)), num_buckets
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that rejects documents that are too short, too repetitive, or score below ``min_score``.

    Each row is evaluated independently on its full ``text``, without a shuffle, so ids may be null or duplicated. A
    null text is treated as empty and is therefore too short. A value exactly at a threshold passes. Empty input
    produces empty output.
    """

    model: LikelihoodRatio
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.2

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics and the filter result to each row, overwriting input columns with the same names.

        ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts markup characters.
        ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
        three-word windows that occur more than once. ``base_failed`` is true if a heuristic rule fails, ``score`` is
        the model score, and ``kept`` is the final result.
        """
        return with_struct_fields(docs, self._verdict(null_to_empty("text")))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with their columns unchanged."""
        return filter_without_pushdown(docs, self._verdict(null_to_empty("text")).kept)

    def _verdict(self, text: Column) -> Column:
        def compute_metrics(word_array: Column) -> Column:
            return make_struct(
                n_words=F.size(word_array).cast("long"),
                word_chars=F.length(F.array_join(word_array, "")).cast("long"),
                n_repeat_words=_count_repeated_words(word_array).cast("long"),
                score=self.model.score(text),
            )

        def apply_rules(metrics: Column) -> Column:
            is_repetitive = (
                100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
            )
            failed = (metrics.n_words < self.min_words) | is_repetitive
            return make_struct(
                n_words=metrics.n_words,
                word_chars=metrics.word_chars,
                n_symbols=F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
                n_dup_lines=_count_duplicate_lines(text).cast("long"),
                n_repeat_words=metrics.n_repeat_words,
                base_failed=failed,
                kept=~failed & (metrics.score >= self.min_score),
                score=metrics.score,
            )

        return let(let(words(text), compute_metrics), apply_rules)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Each window's hash and start index are packed into a long. Sorting these finds the few candidate duplicates, which
    are then verified by sorting on their words. Windows that run past the end each have a unique length, so they are
    never duplicates.
    """
    offsets = range(_REPEAT_WINDOW)

    def get_window(start: Column) -> list[Column]:
        return [F.get(word_array, start + offset) for offset in offsets]

    def encode_window(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_window(start)).cast("long"), 32).bitwiseOR(start)

    def decode_window(code: Column) -> Column:
        start = code.bitwiseAND((1 << 32) - 1).cast("int")
        return make_struct(words=F.concat_ws(" ", *get_window(start)), start=start)

    codes = F.transform(word_array, lambda _, start: encode_window(start))
    candidates = _filter_duplicates_by_key(codes, lambda code: F.shiftright(code, 32))
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, decode_window), lambda window: window.words
    )
    covered_positions = F.transform(
        duplicates,
        lambda window: F.array(*(window.start + offset for offset in offsets)),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items that share their ``key`` with another item. Sorting the items must order them by ``key``."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(F.get(sorted_items, i - 1)) == key(item)) | (
                key(F.get(sorted_items, i + 1)) == key(item)
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_adjacent_duplicates)
