"""Streaming jobs for document indexing and question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattlake.plans.answering import QuestionAnswerer
from wattlake.plans.indexing import DocumentIndex
from wattlake.sources.tables import Table, WriteId
from wattlake.streaming.runner import StreamRunner


def stream_index(
    documents: DataFrame, runner: StreamRunner, index: DocumentIndex
) -> list[StreamingQuery]:
    """Refresh an index with each micro-batch of documents. Refreshes are idempotent, so retries need no write ID."""
    return [
        runner.start("index", documents, lambda batch_df, _: index.refresh(batch_df))
    ]


def stream_answers(
    questions: DataFrame,
    runner: StreamRunner,
    answerer: QuestionAnswerer,
    answers: Table,
) -> list[StreamingQuery]:
    """Answer each micro-batch of questions from prebuilt indexes and append the results to ``answers``."""

    def answer_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        if not answers.has_applied(write_id):
            answers.append(answerer.answer(batch_df), write_id)

    return [runner.start("answers", questions, answer_batch)]
