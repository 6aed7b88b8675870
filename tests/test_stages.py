import json
from dataclasses import replace

import pytest
from pyspark import TaskContext

from tests.support import assert_rows_equal, at, frame
from wattlake.errors import QualityGateError, MissingInputError, RunStoppedError
from wattlake.operators.gate import QualityGate
from wattlake.plans import ingest
from wattlake.plans.audit import AuditLog
from wattlake.plans.stages import StagedRun
from wattlake.schemas import (
    CORRECTION_SCHEMA,
    DOCUMENT_SCHEMA,
    FEED_RECORD_SCHEMA,
    QUESTION_SCHEMA,
)


def feed(spark, *buildings, first_seq=0):
    """Build a synthetic feed for a single meter, with one record per building."""
    rows = [
        (
            seq,
            at(),
            json.dumps(
                {
                    "meter_id": "M1",
                    "building": building,
                    "consumption_kwh": 2,
                    "timestamp": seq,
                }
            ),
        )
        for seq, building in enumerate(buildings, start=first_seq)
    ]
    return frame(spark, FEED_RECORD_SCHEMA, rows)


def ends(run: StagedRun):
    return (
        run.audit.read()
        .filter("event_type != 'START'")
        .select("job_name", "event_type")
    )


def test_stopped_run_resumes_without_repeating_completed_stages(spark, lake):
    run = StagedRun(lake, feed(spark, "Hall", "Hall", None))
    with pytest.raises(RunStoppedError):
        replace(run, should_stop=lambda stage: stage == "bronze_silver").run_readings()
    assert not lake.silver.exists() and lake.silver.unused_folders()
    run.run_readings()
    run.run_readings()
    assert_rows_equal(lake.gold.read(), [("Hall", 2, 2.0, 4.0, 2.0, 2.0)])
    completed_events = [
        (stage, "COMPLETE")
        for stage in ("ingestion", "bronze_silver", "quality_gate", "gold")
    ]
    assert_rows_equal(ends(run), [*completed_events, ("bronze_silver", "FAIL")])


def test_ingest_is_idempotent_after_crash_between_writes(spark, lake, monkeypatch):
    run = StagedRun(lake, feed(spark, "Hall", None))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(lake.dead_letters, "append", None)
        run.run_stage("ingestion")
    run.run_stage("ingestion")
    assert lake.messages.read().count() == lake.dead_letters.read().count() == 1
    assert_rows_equal(run.audit.read().select("row_count").dropna(), [(2,)])
    assert_rows_equal(
        lake.messages.read().select("broker_ts"),
        lake.dead_letters.read().select("failed_at"),
    )


def test_task_retries_do_not_change_rows_or_counts(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of a task")

    flaky_df = (
        feed(spark, *["Hall"] * 9, None)
        .repartition(3, "seq")
        .mapInArrow(fail_first_attempt, FEED_RECORD_SCHEMA)
    )
    assert lake.bronze.overwrite(flaky_df) == lake.bronze.read().count() == 10
    assert ingest.ingest(flaky_df, lake.messages, lake.dead_letters) == (9, 1)
    assert_rows_equal(lake.messages.read().select("seq"), zip(range(9)))


def test_failed_quality_gate_blocks_gold_and_answers(spark, lake):
    lake.gold.overwrite(spark.range(1))
    run = StagedRun(lake, feed(spark, "Hall"), gate=QualityGate(min_rows=2))
    with pytest.raises(QualityGateError):
        run.run_gated()
    assert lake.gold.version == 1 and not lake.answers.exists()
    assert_rows_equal(
        ends(run),
        [
            ("ingestion", "COMPLETE"),
            ("bronze_silver", "COMPLETE"),
            ("quality_gate", "FAIL"),
        ],
    )


@pytest.mark.parametrize("chain", [StagedRun.run_gated, StagedRun.run_end_to_end])
def test_both_pipelines_write_answers_when_quality_gate_passes(spark, lake, chain):
    documents_df = frame(
        spark, DOCUMENT_SCHEMA, [(1, "guide", at(), "Bleed the boiler.\fFace south.")]
    )
    questions_df = frame(spark, QUESTION_SCHEMA, [(1, "boiler.", None)])
    chain(
        StagedRun(
            lake,
            feed(spark, "Hall"),
            frame(spark, CORRECTION_SCHEMA, []),
            documents_df,
            questions_df,
            search={"top_n": 1},
        )
    )
    (answer,) = lake.answers.read().collect()
    assert (
        "Bleed the boiler." in answer.answer
        and len(answer.source_chunk_ids) == lake.gold.read().count() == 1
    )


def test_gold_does_not_depend_on_answers(spark, lake):
    with pytest.raises(MissingInputError, match="documents"):
        StagedRun(lake, feed(spark, "Hall")).run_gated()
    assert lake.gold.read().count() == 1


def test_recovered_readings_are_published_but_not_used_as_donors(spark, lake):
    assert ingest.ingest(
        feed(spark, "", "Hall", 7), lake.messages, lake.dead_letters
    ) == (1, 2)
    assert_rows_equal(
        ingest.replay_dead_letters(lake).select("seq", "donor_seq"), [(0, None), (2, 1)]
    )
    for _ in range(2):
        ingest.ingest(feed(spark, None, first_seq=3), lake.messages, lake.dead_letters)
    assert_rows_equal(
        ingest.replay_dead_letters(lake).select("seq", "donor_seq"), [(0, None), (3, 1)]
    )
    assert_rows_equal(
        ingest.consume(lake.messages.read()).select("seq", "building"),
        [(n, "Hall") for n in (1, 2, 3)],
    )
    assert_rows_equal(lake.dead_letters.read().select("seq"), [(0,)])


def test_feeds_with_overlapping_seq_recover_only_their_own_dead_letters(spark, lake):
    negative_payload = json.dumps(
        {"meter_id": "Z", "building": "Shed", "consumption_kwh": -4, "timestamp": 1}
    )
    other_feed_df = frame(spark, FEED_RECORD_SCHEMA, [(1, at(), negative_payload)])
    for feed_df in (
        feed(spark, "Hall", None),
        other_feed_df,
        feed(spark, "Annex", "Annex"),
    ):
        ingest.ingest(feed_df, lake.messages, lake.dead_letters)
    outcomes_df = ingest.replay_dead_letters(lake).select(
        "seq", "recovered", "building"
    )
    assert_rows_equal(outcomes_df, [(1, True, "Hall"), (1, False, None)])
    assert_rows_equal(lake.dead_letters.read().select("data"), [(negative_payload,)])
    assert_rows_equal(
        ingest.consume(lake.messages.read()).groupBy("status").count(), [("ok", 4)]
    )


def test_publish_failure_does_not_fail_stage_and_next_publish_catches_up(
    spark, lake, monkeypatch
):
    audit = AuditLog(spark, lake.path("audit"))
    sink = lake.table("published")
    with monkeypatch.context() as patch, audit.publishing_to(sink):
        patch.setattr(sink, "append", None)
        audit.run("stage", lambda: 5)
    assert [audit.publish(sink) for _ in range(2)] == [2, 0]


def test_tracked_function_logs_its_outcome(spark, lake):
    audit = AuditLog(spark, lake.path("audit"))
    divide = audit.tracked("divide")(lambda number, by: number // by)
    assert divide(6, by=2) == 3
    with pytest.raises(ZeroDivisionError):
        divide(6, by=0)
    events_df = audit.read().select("event_type", "row_count")
    assert_rows_equal(
        events_df, [("START", None), ("COMPLETE", 3), ("START", None), ("FAIL", None)]
    )


def test_audit_log_failure_does_not_fail_stage(spark, caplog):
    assert (
        AuditLog(spark, "unknown-scheme://nowhere/audit").run("stage", lambda: 5) == 5
    )
    assert "could not log START" in caplog.text
