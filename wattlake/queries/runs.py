"""Queries that run multi-stage pipelines and analyze their lineage events."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.errors import QualityGateError, RunStoppedError
from wattlake.operators import lineage, medallion, validation
from wattlake.operators.frames import union_all
from wattlake.operators.gate import QualityGate
from wattlake.plans.audit import AuditLog
from wattlake.plans.lake import Lake
from wattlake.plans.lakehouse import build_gold
from wattlake.plans.stages import StagedRun
from wattlake.sources.datasets import read_dataset

log = logging.getLogger(__name__)


def _build_feed_run(spark: SparkSession, data_dir: str) -> StagedRun:
    return StagedRun(
        Lake.in_scratch(spark),
        feed=read_dataset(spark, data_dir, "reading_feed", spread=True),
    )


def _build_qa_run(spark: SparkSession, data_dir: str) -> StagedRun:
    return replace(
        _build_feed_run(spark, data_dir),
        documents=read_dataset(spark, data_dir, "guide_docs", spread=True),
        questions=read_dataset(spark, data_dir, "user_questions"),
    )


def _passes_gate(chain: Callable[..., None], *arguments) -> bool:
    try:
        chain(*arguments)
    except QualityGateError as exc:
        log.warning("the gate blocked the run with %s", exc.verdict)
        return False
    return True


def _gold_if_passed(chain: Callable[[], None], lake: Lake) -> DataFrame:
    return (
        lake.gold.read()
        if _passes_gate(chain)
        else medallion.to_gold(lake.silver.read()).limit(0)
    )


def trusted_building_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total consumption per building from valid, deduplicated feed records that pass the quality gate."""
    run = _build_feed_run(spark, data_dir)
    return _gold_if_passed(run.run_readings, run.lake)


def gated_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline, which also stores answers, and return gold.

    If the quality gate fails, neither gold nor answers are written and the result is empty.
    """
    run = _build_qa_run(spark, data_dir)
    return _gold_if_passed(run.run_gated, run.lake)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with corrections and return gold, flagging whether the merged silver passed the quality gate."""
    run = replace(
        _build_qa_run(spark, data_dir),
        corrections=read_dataset(spark, data_dir, "reading_corrections"),
    )
    gate_passed = _passes_gate(run.run_end_to_end)
    return run.lake.gold.read().withColumn("gate_passed", F.lit(gate_passed))


def resume_stopped_job(
    spark: SparkSession, data_dir: str, stop_at: str = "bronze_silver"
) -> DataFrame:
    """Stop the readings pipeline at the given stage, restart it, and return row and kWh totals for each output."""
    run = _build_feed_run(spark, data_dir)
    with suppress(RunStoppedError, QualityGateError):
        replace(run, should_stop=lambda stage: stage == stop_at).run_readings()
    restarted_run = replace(run, lake=Lake(spark, run.lake.root))
    lake = restarted_run.lake
    gold = _gold_if_passed(restarted_run.run_readings, lake)
    outputs = {
        "messages": validation.decode_messages(lake.messages.read()).select(
            "consumption_kwh"
        ),
        "dead_letters": lake.dead_letters.read().select(F.lit(None).cast("double")),
        "silver": lake.silver.read().select("consumption_kwh"),
        "gold": gold.select("total_consumption"),
    }
    agg_exprs = [F.count("*").alias("row_count"), F.sum("kwh").alias("total_kwh")]
    totals = (
        df.toDF("kwh").agg(F.lit(name).alias("output_name"), *agg_exprs)
        for name, df in outputs.items()
    )
    return union_all(totals)


def _build_audited_runs(lake: Lake, data_dir: str) -> list[Callable[[], bool]]:
    """Build two runs that publish silver and gold: one prefiltered to drop rows the gate rejects, one unfiltered."""
    silver = medallion.to_silver(read_dataset(lake.spark, data_dir, "meter_readings"))

    def publish(namespace: str, readings: DataFrame) -> None:
        audit_log = AuditLog(lake.spark, lake.path("audit"), namespace)
        audit_log.run("bronze_silver", lambda: lake.silver.overwrite(readings))
        audit_log.run(
            "quality_gate", lambda: QualityGate().enforce(lake.silver.read()).row_count
        )
        audit_log.run("gold", lambda: build_gold(lake.silver, lake.gold))

    inputs = {"screened": medallion.prefilter(silver), "unscreened": silver}
    return [
        partial(_passes_gate, publish, namespace, readings)
        for namespace, readings in inputs.items()
    ]


def audited_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log from publishing silver twice: prefiltered to drop rows the gate rejects, then unfiltered."""
    lake = Lake.in_scratch(spark)
    for run in _build_audited_runs(lake, data_dir):
        run()
    events = AuditLog(spark, lake.path("audit")).read()
    return events.select(
        "job_namespace", "job_name", "event_type", "row_count", "run_id", "event_time"
    )


def publish_audit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit log after each audited run and again at the end, and return the lineage catalog messages."""
    lake = Lake.in_scratch(spark)
    audit_log = AuditLog(spark, lake.path("audit"))
    published_events = lake.table("published_events")
    for run in _build_audited_runs(lake, data_dir):
        with audit_log.publishing_to(published_events):
            run()
    audit_log.publish(published_events)

    event_json = F.col("msg_value").cast("string")
    return published_events.read().select(
        F.get_json_object(event_json, "$.job.namespace").alias("job_namespace"),
        F.get_json_object(event_json, "$.job.name").alias("job_name"),
        F.get_json_object(event_json, "$.eventType").alias("event_type"),
        "export_no",
        F.get_json_object(event_json, "$.run.runId").alias("run_id"),
        F.get_json_object(event_json, "$.eventTime")
        .cast("timestamp")
        .alias("event_time"),
        event_json.alias("event_json"),
    )


def export_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct lineage event as OpenLineage JSON."""
    return lineage.to_openlineage_events(
        read_dataset(spark, data_dir, "lineage_events").distinct()
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one status row per logged run."""
    return lineage.run_status(read_dataset(spark, data_dir, "lineage_events"))


def pair_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair start and end events by timestamp, for producers that log each event under a new run ID."""
    return lineage.pair_stage_events(read_dataset(spark, data_dir, "lineage_events"))


def stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure and duration metrics per stage and day, across all namespaces."""
    return lineage.compute_stage_health(pair_stage_events(spark, data_dir))


def gate_bypass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold and retrieval stages that started when the most recent quality gate run, if any, had not passed."""
    return lineage.find_gate_bypasses(read_dataset(spark, data_dir, "lineage_events"))
