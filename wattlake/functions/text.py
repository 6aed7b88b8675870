"""Tokenization and hashing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.numbers import safe_divide

PAGE_BREAK = "\f"

# Unicode whitespace, including non-breaking spaces, plus the four ASCII separator control characters.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules only. Without the collation, the result for "I" would depend on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokens(text: Column) -> Column:
    """Lowercase text and split it on whitespace. Punctuation stays attached; null input gives an empty array."""
    return F.array_remove(
        F.split(lower_case(F.coalesce(text, F.lit(""))), _WHITESPACE_PATTERN), ""
    )


def has_token(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"[^{_WHITESPACE_PATTERN}]")


def token_set(text: Column) -> Column:
    """Return the distinct tokens in the text."""
    return F.array_distinct(tokens(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the intersection over union of two sets, or 0 if both are empty. Fastest with the smaller set as ``left``."""
    intersection_size = F.size(F.array_intersect(right, left))
    return safe_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, for use as a join or grouping key that avoids shuffling the full text."""
    return F.unhex(F.sha2(text, 256))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))
