"""Data quality rules for each layer. They differ intentionally, mainly on empty strings, NaN and null timestamps."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.numbers import is_absent, is_finite
from wattlake.schemas import READING_COLUMNS


@dataclass(frozen=True)
class Rule:
    """A named check on one column. ``kept_by`` builds its predicate, which may evaluate to null for null input."""

    column: str
    name: str
    kept_by: Callable[[Column], Column]

    def is_kept(self) -> Column:
        """Return the predicate that a row must satisfy."""
        return self.kept_by(F.col(self.column))

    def is_broken(self) -> Column:
        """Return true where the predicate is false, so a null value violates only the not-null rule. Never null."""
        return self.is_kept().eqNullSafe(False)


class RuleSet:
    """Rules that a row must all satisfy. Every checked column is expected to have a not-null rule."""

    def __init__(self, *rules: Rule):
        self.rules = rules

    def passes(self) -> Column:
        """Return whether the row satisfies every rule, as a plain conjunction that allows predicate pushdown."""
        return reduce(and_, (rule.is_kept() for rule in self.rules))

    def broken_count(self) -> Column:
        """Return the number of rules the row violates."""
        return reduce(add, (rule.is_broken().cast("long") for rule in self.rules))


def not_null(column: str) -> Rule:
    """Require a non-null value."""
    return Rule(column, "not_null", lambda value: value.isNotNull())


def not_null_or_nan(column: str) -> Rule:
    """Require a value that is neither null nor NaN."""
    return Rule(column, "not_null", lambda value: ~is_absent(value))


def not_empty(column: str) -> Rule:
    """Require a non-empty string. Whitespace-only strings pass."""
    return Rule(column, "min_length", lambda value: value != "")


def is_positive(column: str) -> Rule:
    """Require a number greater than 0. NaN passes, because Spark orders it above all other numbers."""
    return Rule(column, "greater_than_zero", lambda value: value > 0)


def finite(column: str) -> Rule:
    """Require a number that is neither NaN nor infinite."""
    return Rule(column, "finite", is_finite)


_METER_RULES = (not_null("meter_id"), not_empty("meter_id"))
_CONSUMPTION_RULES = (
    not_null_or_nan("consumption_kwh"),
    is_positive("consumption_kwh"),
)

PREFILTER_RULES = RuleSet(*_METER_RULES, *_CONSUMPTION_RULES)
CONTRACT_RULES = RuleSet(
    *_METER_RULES,
    not_null("building"),
    not_empty("building"),
    *_CONSUMPTION_RULES,
    not_null("reading_ts"),
)
BRONZE_RULES = RuleSet(*(not_null(column) for column in READING_COLUMNS))
SILVER_RULES = RuleSet(
    not_null("meter_id"),
    not_null("building"),
    not_null("consumption_kwh"),
    is_positive("consumption_kwh"),
)
GATE_RULES = RuleSet(*_METER_RULES, not_null("building"), *_CONSUMPTION_RULES)
ANALYSIS_RULES = RuleSet(*CONTRACT_RULES.rules, finite("consumption_kwh"))
