"""Column expression helpers shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of a string, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_chars(text: Column) -> Column:
    """Split a string into an array with one string per code point."""
    return F.array_remove(F.split(text, ""), "")


def array_indexes(array: Column) -> Column:
    """Return the zero-based indexes of an array's elements."""
    return F.transform(array, lambda _, index: index)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of dividing as doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def make_struct(**values: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in values.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    Spark does not apply subexpression elimination inside lambdas, so an array computed in one is rebuilt per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
