"""Exceptions that jobs raise deliberately, so callers can distinguish expected errors from unexpected failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row


class WattlakeError(Exception):
    """Base class for expected job errors."""


class MissingInputError(WattlakeError):
    """A required dataset, table or model does not exist."""


class AmbiguousInputError(WattlakeError):
    """Distinct inputs would be assigned the same ID."""


class IndexMismatchError(WattlakeError):
    """The encoder or chunker differs from the one used to build the index or vector store."""


class ConvergenceError(WattlakeError):
    """A model did not converge within the maximum number of iterations."""


class SchemaConflictError(WattlakeError):
    """Incoming rows do not match the table schema. ``conflicts`` maps each offending column to the reason."""

    def __init__(self, conflicts: Mapping[str, str]):
        self.conflicts = dict(sorted(conflicts.items()))
        super().__init__(
            "; ".join(f"{column} {reason}" for column, reason in self.conflicts.items())
        )


class AmbiguousMergeError(WattlakeError):
    """Multiple source rows match the same target row. ``conflicts`` has one row per conflicting merge key."""

    def __init__(self, keys: Sequence[str], conflicts: DataFrame, count: int):
        self.conflicts = conflicts
        super().__init__(
            f"{count} value(s) of ({', '.join(keys)}) are matched by more than one source row"
        )


class QualityGateError(WattlakeError):
    """A table failed the quality gate. ``verdict`` names the failed check and ``examples`` holds offending values."""

    def __init__(
        self,
        verdict: str,
        detail: str,
        report: Row | None = None,
        examples: Sequence[Row] = (),
    ):
        self.verdict = verdict
        self.report = report
        self.examples = list(examples)
        lines = [
            f"quality gate failed with {verdict}: {detail}",
            *(f"  {row.asDict()}" for row in examples),
        ]
        super().__init__("\n".join(lines))


class RunStoppedError(WattlakeError):
    """A staged run was stopped on request. Rerun it with the same key to resume."""
