"""Data quality gate: row count, null ratio and column checks, computed in a single aggregation."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattlake.errors import QualityGateError
from wattlake.functions.numbers import is_absent, safe_divide
from wattlake.operators.rules import GATE_RULES, RuleSet
from wattlake.schemas import READING_COLUMNS
from wattlake.sources.scratch import materialize

log = logging.getLogger(__name__)

PASSED = "passed"
BAD_SCHEMA = "bad_schema"
TOO_FEW_ROWS = "too_few_rows"
TOO_MANY_NULLS = "too_many_nulls"
BAD_VALUES = "bad_values"

REQUIRED_TYPES = {
    "meter_id": "string",
    "building": "string",
    "consumption_kwh": "double",
}
_MAX_ERROR_EXAMPLES = 10


@dataclass(frozen=True)
class QualityGate:
    """Data quality checks that a table must pass before downstream stages run.

    The verdict is the first check to fail: fewer than ``min_rows`` rows, a null ratio above ``max_null_ratio`` in any
    of ``columns``, or any value that violates ``checks``. Duplicate meter ids only log a warning.
    """

    max_null_ratio: float = 0.05
    min_rows: int = 1
    columns: Sequence[str] = READING_COLUMNS
    checks: RuleSet = GATE_RULES
    required_types: Mapping[str, str] = field(default_factory=REQUIRED_TYPES.copy)

    def report(self, readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the quality metrics and verdict for the whole table, or per group if ``by`` is given."""
        count_exprs = self._tallies(readings)
        per_meter = readings.groupBy(*by, "meter_id").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        totals = per_meter.groupBy(*by).agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_exprs),
            F.count("*").alias("meters"),
        )
        duplicate_count = (F.col("row_count") - F.col("meters")).alias(
            "duplicate_meter_ids"
        )
        return self._judge(totals).select(
            *by, "row_count", "null_ratio", "failure_cases", duplicate_count, "verdict"
        )

    def verdicts(self, readings: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return ``report`` without the duplicate meter id count, using a single aggregation."""
        return self.verdicts_of_totals(self.totals(readings, by), by)

    def totals(self, readings: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the counts that determine each group's verdict. They are additive across disjoint sets of rows."""
        return readings.groupBy(*by).agg(
            *(expr.alias(name) for name, expr in self._tallies(readings).items())
        )

    def verdicts_of_totals(self, totals: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute ``verdicts`` from pre-aggregated ``totals``."""
        return self._judge(totals).select(
            *by, "row_count", "null_ratio", "failure_cases", "verdict"
        )

    def null_ratios(self, readings: DataFrame) -> DataFrame:
        """Return one row per column with its null ratio and whether it exceeds ``max_null_ratio``."""
        null_counts = [
            count.alias(column) for column, count in self._null_counts(readings).items()
        ]
        per_column = readings.agg(
            F.count("*").alias("row_count"), *null_counts
        ).unpivot("row_count", list(self.columns), "column_name", "null_count")
        ratio = safe_divide(F.col("null_count"), F.col("row_count"))
        over_limit = (ratio > self.max_null_ratio).alias("over_limit")
        return per_column.select(
            "column_name",
            "row_count",
            "null_count",
            ratio.alias("null_ratio"),
            over_limit,
        )

    def failure_cases(self, readings: DataFrame) -> DataFrame:
        """Return each invalid row once per failed check, with ``column_name`` and ``failed_check``."""
        violations = [
            F.when(
                rule.is_broken(),
                F.struct(
                    F.lit(rule.column).alias("column_name"),
                    F.lit(rule.name).alias("failed_check"),
                ),
            )
            for rule in self.checks.rules
        ]
        return readings.filter(~self.checks.passes()).select(
            "*", F.inline(F.array_compact(F.array(*violations)))
        )

    def check_schema(self, readings: DataFrame) -> None:
        """Raise ``QualityGateError`` if a required column is missing or has the wrong type."""
        actual_types = dict(readings.dtypes)
        mismatches = [
            f"{column} must be {expected_type} but is {actual_types.get(column, 'absent')}"
            for column, expected_type in self.required_types.items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise QualityGateError(BAD_SCHEMA, "; ".join(mismatches))

    def inspect(self, readings: DataFrame) -> DataFrame:
        """Validate the schema and materialize the ``report`` regardless of verdict. Warn on duplicate meter ids."""
        self.check_schema(readings)
        report = materialize(self.report(readings)).frame
        _warn_on_duplicates(report.first())
        return report

    def enforce(self, readings: DataFrame) -> Row:
        """Return the report if the table passes; otherwise raise ``QualityGateError``."""
        self.check_schema(readings)
        report = self.report(readings).first()
        _warn_on_duplicates(report)
        if report.verdict == PASSED:
            return report
        detail = {
            TOO_FEW_ROWS: f"{report.row_count} rows where {self.min_rows} are required",
            TOO_MANY_NULLS: f"{report.null_ratio:.2%} nulls where {self.max_null_ratio:.2%} are allowed",
            BAD_VALUES: f"{report.failure_cases} failure case(s)",
        }[report.verdict]
        examples = (
            self.failure_cases(readings).take(_MAX_ERROR_EXAMPLES)
            if report.failure_cases
            else []
        )
        raise QualityGateError(report.verdict, detail, report, examples)

    def _null_counts(self, readings: DataFrame) -> dict[str, Column]:
        dtypes = dict(readings.dtypes)
        return {
            column: F.count_if(
                (is_absent if dtypes[column] in ("float", "double") else F.isnull)(
                    F.col(column)
                )
            )
            for column in self.columns
            if column in dtypes
        }

    def _tallies(self, readings: DataFrame) -> dict[str, Column]:
        null_counts = {
            f"nulls_in_{column}": count
            for column, count in self._null_counts(readings).items()
        }
        return {
            "row_count": F.count("*"),
            "failure_cases": F.sum(self.checks.broken_count()),
            **null_counts,
        }

    def _judge(self, totals: DataFrame) -> DataFrame:
        max_null_count = F.array_max(
            F.array(*(name for name in totals.columns if name.startswith("nulls_in_")))
        )
        ratio = safe_divide(max_null_count, F.col("row_count"))
        verdict = (
            F.when(F.col("row_count") < self.min_rows, TOO_FEW_ROWS)
            .when(ratio > self.max_null_ratio, TOO_MANY_NULLS)
            .when(F.col("failure_cases") > 0, BAD_VALUES)
            .otherwise(PASSED)
        )
        return totals.withColumns({"null_ratio": ratio, "verdict": verdict})


def _warn_on_duplicates(report: Row) -> None:
    if report.duplicate_meter_ids:
        log.warning(
            "%d of %d rows repeat a meter id",
            report.duplicate_meter_ids,
            report.row_count,
        )
