"""Audit logging: a START event before each stage and a COMPLETE or FAIL event after it."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.lineage import COMPLETE, FAIL, START, to_openlineage_events
from wattlake.schemas import LINEAGE_EVENT_SCHEMA
from wattlake.sources import files
from wattlake.sources.datasets import read_input
from wattlake.sources.topics import Destination, KafkaTopic

log = logging.getLogger(__name__)

AUDIT_EVENT_SCHEMA = f"{LINEAGE_EVENT_SCHEMA}, row_count bigint"


class AuditLog:
    """An append-only JSON table of lineage events, in the schema that the lineage operators and streams read.

    Each event is written to its own small file, so jobs can log concurrently and logging needs no executor.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        namespace: str = "default",
        producer: str = "wattlake",
    ):
        self.spark = spark
        self.path = path
        self.namespace = namespace
        self.producer = producer

    def run[T](self, job_name: str, stage: Callable[[], T]) -> T:
        """Run a stage and log its events under one run id. On an exception, log FAIL and re-raise.

        If the stage returns an ``int``, it is logged as the row count.
        """
        run_id = self.emit(job_name, START)
        try:
            result = stage()
        except BaseException:
            self.emit(job_name, FAIL, run_id)
            raise
        self.emit(job_name, COMPLETE, run_id, result if type(result) is int else None)
        return result

    def tracked(self, job_name: str) -> Callable[[Callable], Callable]:
        """Return a decorator that wraps every call to a function in ``run``."""

        def decorator(stage: Callable) -> Callable:
            return wraps(stage)(
                lambda *args, **kwargs: self.run(
                    job_name, lambda: stage(*args, **kwargs)
                )
            )

        return decorator

    def emit(
        self,
        job_name: str,
        event_type: str,
        run_id: str | None = None,
        row_count: int | None = None,
    ) -> str:
        """Write one event and return its run id. Write failures are logged as warnings, not raised."""
        event = {
            "run_id": run_id or str(uuid.uuid4()),
            "event_type": event_type,
            "event_time": datetime.now(UTC).isoformat(timespec="microseconds"),
            "job_namespace": self.namespace,
            "job_name": job_name,
            "producer": self.producer,
            "row_count": row_count,
        }
        try:
            files.create_file(
                self.spark,
                f"{self.path}/event-{uuid.uuid4().hex}.json",
                json.dumps(event).encode(),
            )
        except Exception as exc:
            log.warning("could not log %s of %s: %s", event_type, job_name, exc)
        return event["run_id"]

    def read(self) -> DataFrame:
        """Read all events logged at this path, across all namespaces."""
        return read_input(self.spark, self.path, AUDIT_EVENT_SCHEMA, file_format="json")

    def publish(self, destination: Destination) -> int:
        """Append unpublished events to the destination as OpenLineage messages keyed by run. Returns the count.

        Events are deduplicated against the messages already in the destination, so an export is idempotent and safe to
        retry after an interruption. Table destinations also record the ``export_no`` of each message.
        """
        events = to_openlineage_events(self.read())
        messages = events.select(
            *(F.col(name).cast("binary") for name in events.columns)
        ).toDF("msg_key", "msg_value")
        if isinstance(destination, KafkaTopic) or destination.exists():
            messages = messages.join(
                destination.read().select("msg_value"), "msg_value", "left_anti"
            )
        if isinstance(destination, KafkaTopic):
            return destination.append(messages)
        export_no = destination.notes.get("exports", 0) + 1
        return destination.append(
            messages.withColumn("export_no", F.lit(export_no)), exports=export_no
        )

    @contextmanager
    def publishing_to(self, destination: Destination) -> Iterator[None]:
        """Call ``publish`` when the block exits, even if it raises.

        Publish failures are logged as warnings; the next attempt sends any missed events.
        """
        try:
            yield
        finally:
            try:
                self.publish(destination)
            except Exception as exc:
                log.warning("could not publish the audit log: %s", exc)
