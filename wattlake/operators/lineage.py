"""Job run history derived from START, COMPLETE and FAIL lineage events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.json_values import to_json_text
from wattlake.functions.times import HOUR, SECOND, micros_between, utc_date
from wattlake.operators.ordered import (
    with_window_columns,
    previous_non_null,
    compute_median_bounds,
    next_value,
)
from wattlake.operators.skew import detect_skew
from wattlake.sources.scratch import materialize

START = "START"
COMPLETE = "COMPLETE"
FAIL = "FAIL"
RUNNING = "RUNNING"
STALLED = "STALLED"
UNFINISHED = "UNFINISHED"
RUN_KEY = ("job_namespace", "job_name", "run_id")

# The OpenLineage schema URL declared by exported events.
RUN_EVENT_SCHEMA = "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/RunEvent"


def _event_type_position(*event_types: str) -> Column:
    return F.array_position(F.lit(list(event_types)), F.col("event_type"))


def to_openlineage_events(events: DataFrame) -> DataFrame:
    """Serialize each event as an OpenLineage JSON ``run_event``, with a ``run_key`` for partitioning by run."""
    payload = F.struct(
        F.col("event_type").alias("eventType"),
        F.col("event_time").alias("eventTime"),
        F.struct(F.col("run_id").alias("runId")).alias("run"),
        F.struct(
            F.col("job_namespace").alias("namespace"), F.col("job_name").alias("name")
        ).alias("job"),
        "producer",
        F.lit(RUN_EVENT_SCHEMA).alias("schemaURL"),
    )
    return events.select(
        F.concat_ws("/", *RUN_KEY).alias("run_key"),
        to_json_text(payload).alias("run_event"),
    )


def compute_run_milestones(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the timestamps of each run's first START, last COMPLETE, last FAIL and last event of any type."""
    event_time = F.col("event_time")
    event_type = F.col("event_type")
    return events.groupBy(*RUN_KEY).agg(
        F.min(F.when(event_type == START, event_time)).alias("started_at"),
        F.max(F.when(event_type == COMPLETE, event_time)).alias("completed_at"),
        F.max(F.when(event_type == FAIL, event_time)).alias("failed_at"),
        F.max(event_time).alias("last_event_at"),
        *extra_aggs,
    )


def combine_milestones(milestones: DataFrame) -> DataFrame:
    """Merge partial ``compute_run_milestones`` results from separate sets of events into one row per run."""
    max_timestamps = (
        F.max(name).alias(name)
        for name in ("completed_at", "failed_at", "last_event_at")
    )
    return milestones.groupBy(*RUN_KEY).agg(
        F.min("started_at").alias("started_at"), *max_timestamps
    )


def _with_run_state(milestones: DataFrame, open_state: Column) -> DataFrame:
    ended_at = F.greatest("completed_at", "failed_at")
    state = (
        F.when(ended_at.isNull(), open_state)
        .when(ended_at == F.col("failed_at"), FAIL)
        .otherwise(COMPLETE)
    )
    return milestones.withColumns({"ended_at": ended_at, "run_state": state})


def run_status(events: DataFrame) -> DataFrame:
    """Return each run's state, duration and distinct event count. FAIL takes precedence on a timestamp tie."""
    distinct_events = events.select(*RUN_KEY, "event_type", "event_time").distinct()
    runs = _with_run_state(
        compute_run_milestones(distinct_events, F.count("*").alias("event_count")),
        F.lit(RUNNING),
    )
    duration = (micros_between(F.col("started_at"), F.col("ended_at")) / SECOND).alias(
        "duration_seconds"
    )
    return runs.select(
        *RUN_KEY, "started_at", "ended_at", "run_state", duration, "event_count"
    )


def compute_run_status(
    milestones: DataFrame, stall_timeout_micros: int = HOUR
) -> DataFrame:
    """Return the state of each run.

    An open run is STALLED if it started more than ``stall_timeout_micros`` before the latest event across all runs.
    """
    max_event_time = milestones.agg(F.max("last_event_at")).scalar()
    open_state = F.when(
        micros_between(F.col("started_at"), max_event_time) > stall_timeout_micros,
        STALLED,
    ).otherwise(RUNNING)
    return _with_run_state(milestones, open_state).select(
        *RUN_KEY, "started_at", "ended_at", "run_state"
    )


def pair_stage_events(events: DataFrame) -> DataFrame:
    """Pair each START with the next event of its stage and producer if that is COMPLETE or FAIL, ignoring run ids."""
    stage_keys = ["job_namespace", "job_name", "producer"]
    lifecycle_events = events.filter(F.col("event_type").isin(START, COMPLETE, FAIL))
    paired = with_window_columns(
        lifecycle_events.select(
            *stage_keys, "run_id", "event_type", "event_time"
        ).distinct(),
        detect_skew(lifecycle_events, stage_keys),
        ["event_time", _event_type_position(START, FAIL, COMPLETE), "run_id"],
        after=next_value(F.struct("run_id", "event_type", "event_time")),
    )
    end_event = F.when(F.col("after.event_type") != START, F.col("after"))
    return paired.filter(F.col("event_type") == START).select(
        *stage_keys,
        F.col("run_id").alias("start_run_id"),
        F.col("event_time").alias("started_at"),
        end_event.run_id.alias("end_run_id"),
        end_event.event_time.alias("ended_at"),
        F.coalesce(end_event.event_type, F.lit(UNFINISHED)).alias("outcome"),
    )


def compute_stage_health(event_pairs: DataFrame) -> DataFrame:
    """Aggregate ``pair_stage_events`` output per stage and day: outcome counts, exact median and maximum duration."""
    keys = ["job_name", "start_day"]
    outcome = F.col("outcome")
    duration_micros = F.when(
        outcome == COMPLETE, micros_between(F.col("started_at"), F.col("ended_at"))
    )
    start_day = utc_date(F.col("started_at")).alias("start_day")
    runs = materialize(
        event_pairs.select(
            "job_name", start_day, outcome, duration_micros.alias("took")
        )
    )
    counts = runs.frame.groupBy(*keys).agg(
        F.count_if(outcome == COMPLETE).alias("completed"),
        F.count_if(outcome == FAIL).alias("failed"),
        F.count_if(outcome == UNFINISHED).alias("unfinished"),
        F.max("took").alias("longest"),
    )
    return counts.join(
        compute_median_bounds(runs.frame, detect_skew(runs, keys), "took"), keys, "left"
    ).select(
        *keys,
        "completed",
        "failed",
        "unfinished",
        F.try_divide("failed", F.col("completed") + F.col("failed")).alias(
            "failure_rate"
        ),
        ((F.col("lower_middle") + F.col("upper_middle")) / (2 * SECOND)).alias(
            "median_seconds"
        ),
        (F.col("longest") / SECOND).alias("max_seconds"),
    )


def find_gate_bypasses(
    events: DataFrame,
    gate_job: str = "quality_gate",
    gated_jobs: Sequence[str] = ("gold", "rag"),
) -> DataFrame:
    """Find starts of ``gated_jobs`` where the preceding gate event in the namespace is missing or not COMPLETE."""
    job_name = F.col("job_name")
    event_type = F.col("event_type")
    is_gate = (job_name == gate_job) & event_type.isin(START, COMPLETE, FAIL)
    relevant_events = events.filter(
        is_gate | (job_name.isin(*gated_jobs) & (event_type == START))
    )
    timeline = with_window_columns(
        relevant_events.select(*RUN_KEY, "event_type", "event_time").distinct(),
        detect_skew(relevant_events, ["job_namespace"]),
        ["event_time", ~is_gate, _event_type_position(START, COMPLETE, FAIL), "run_id"],
        last_gate=previous_non_null(
            F.when(is_gate, F.struct("event_type", "event_time"))
        ),
    )
    return timeline.filter(
        ~is_gate & ~F.col("last_gate.event_type").eqNullSafe(COMPLETE)
    ).select(
        *RUN_KEY,
        F.col("event_time").alias("started_at"),
        F.col("last_gate.event_type").alias("gate_state"),
        F.col("last_gate.event_time").alias("gate_time"),
    )
