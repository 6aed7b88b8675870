"""The full pipeline as audited, resumable stages that exchange data through persisted tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wattlake.errors import MissingInputError, RunStoppedError
from wattlake.operators.gate import QualityGate
from wattlake.plans import lakehouse
from wattlake.plans.answering import answer_from_documents
from wattlake.plans.audit import AuditLog
from wattlake.plans.indexing import DocumentIndex
from wattlake.plans.ingest import ingest
from wattlake.plans.lake import Lake
from wattlake.session import run_concurrently
from wattlake.sources import files
from wattlake.sources.tables import WriteId

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRun:
    """A single pipeline run over a lake. A scheduler can call ``run_stage`` for each stage or run a whole sequence.

    ``key`` identifies the run: on a rerun with the same key, completed stages are skipped and an incomplete stage
    restarts without duplicating data. Inputs are required only for the stages that use them. ``search`` holds
    ``QuestionAnswerer`` settings.

    ``should_stop`` is called with the stage name once that stage's files are written. If it returns true, the run ends
    with ``RunStoppedError``. The expensive silver stage also calls it before committing those files.
    """

    lake: Lake
    feed: DataFrame | None = None
    corrections: DataFrame | None = None
    documents: DataFrame | None = None
    questions: DataFrame | None = None
    gate: QualityGate = field(default_factory=QualityGate)
    index: DocumentIndex | None = None
    search: Mapping[str, object] = field(default_factory=dict)
    key: str = field(default_factory=lambda: uuid.uuid4().hex)
    namespace: str = "default"
    should_stop: Callable[[str], bool] | None = None

    @property
    def audit(self) -> AuditLog:
        """The audit log that the stages write to."""
        return AuditLog(self.lake.spark, self.lake.path("audit"), self.namespace)

    def run_stage(self, stage: str) -> None:
        """Run one of ``STAGES`` with audit logging, unless this run has already completed it."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        marker_path = self.lake.path(f"runs/{self.key}/{stage}.finished")
        if files.exists(self.lake.spark, marker_path):
            log.info("run %s has already finished %s", self.key, stage)
            return
        self.audit.run(stage, lambda: STAGES[stage](self))
        files.create_file(self.lake.spark, marker_path, b"")
        self.stop_if_asked(stage)

    def run_readings(self) -> None:
        """Ingest, build silver, and publish gold only if silver passes the quality gate."""
        self._run_in_turn("ingestion", "bronze_silver", "quality_gate", "gold")

    def run_gated(self) -> None:
        """Run the same stages as ``run_readings``, with the RAG stage running concurrently with gold."""
        self._run_in_turn("ingestion", "bronze_silver", "quality_gate")
        run_concurrently(
            self.lake.spark,
            lambda: self.run_stage("gold"),
            lambda: self.run_stage("rag"),
        )

    def run_end_to_end(self) -> None:
        """Run all stages, including corrections. Gold is published before the quality gate, which blocks only RAG."""
        self._run_in_turn(
            "ingestion", "bronze_silver", "corrections", "gold", "quality_gate", "rag"
        )

    def stop_if_asked(self, stage: str) -> None:
        """Raise ``RunStoppedError`` if ``should_stop`` returns true for this stage."""
        if self.should_stop and self.should_stop(stage):
            raise RunStoppedError(f"run {self.key} was stopped at {stage}")

    def _run_in_turn(self, *stages: str) -> None:
        for stage in stages:
            self.run_stage(stage)


def _require_input(df: DataFrame | None, name: str) -> DataFrame:
    if df is None:
        raise MissingInputError(f"this stage needs the input '{name}'")
    return df


def _ingest(run: StagedRun) -> int:
    feed = _require_input(run.feed, "feed")
    return sum(
        ingest(
            feed, run.lake.messages, run.lake.dead_letters, WriteId(f"run-{run.key}")
        )
    )


def _build_silver(run: StagedRun) -> int:
    messages = run.lake.messages.read()
    return lakehouse.build_silver_from_messages(
        messages, run.lake, lambda _: run.stop_if_asked("bronze_silver")
    )


def _answer(run: StagedRun) -> int:
    documents = _require_input(run.documents, "documents")
    questions = _require_input(run.questions, "questions")
    return answer_from_documents(
        documents, questions, run.lake, run.index, **run.search
    )


# Stage functions, keyed by their name in the audit log. Each returns the number of rows it wrote or checked.
STAGES: dict[str, Callable[[StagedRun], int]] = {
    "ingestion": _ingest,
    "bronze_silver": _build_silver,
    "corrections": lambda run: lakehouse.apply_corrections(
        _require_input(run.corrections, "corrections"), run.lake
    ),
    "quality_gate": lambda run: run.gate.enforce(run.lake.silver.read()).row_count,
    "gold": lambda run: lakehouse.build_gold(run.lake.silver, run.lake.gold),
    "rag": _answer,
}
