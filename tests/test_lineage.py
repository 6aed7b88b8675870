"""Tests for run lineage and ranking evaluation, using synthetic events and hand-computed expected values."""

import math

import pytest

from tests.support import assert_rows_equal, at, frame, write_datasets
from wattlake.operators import evaluation, lineage
from wattlake.queries import search
from wattlake.schemas import LINEAGE_EVENT_SCHEMA, RELEVANCE_LABEL_SCHEMA


def make_events(spark, *rows):
    """Build a lineage event DataFrame from (job name, run ID, event type, hour) tuples."""
    return frame(
        spark,
        LINEAGE_EVENT_SCHEMA,
        [
            (run_id, event_type, at(hour), "site", job, "tool")
            for job, run_id, event_type, hour in rows
        ],
    )


def test_run_status(spark):
    events = make_events(
        spark,
        *[
            ("gold", "done", "START", 1),
            ("gold", "done", "START", 1),
            ("gold", "done", "COMPLETE", 3),
        ],
        *[
            ("gold", "tied", "START", 1),
            ("gold", "tied", "COMPLETE", 2),
            ("gold", "tied", "FAIL", 2),
        ],
        *[("gold", "open", "START", 5), ("gold", "headless", "COMPLETE", 4)],
    )
    expected = [
        ("done", at(1), at(3), "COMPLETE", 7200.0, 2),
        ("tied", at(1), at(2), "FAIL", 3600.0, 3),
        ("open", at(5), None, "RUNNING", None, 1),
        ("headless", None, at(4), "COMPLETE", None, 1),
    ]
    assert_rows_equal(
        lineage.run_status(events).drop("job_namespace", "job_name"), expected
    )


def test_pairs_events_by_time_and_computes_stage_health(spark):
    event_types = {
        0: "START",
        1: "START",
        2: "COMPLETE",
        3: "COMPLETE",
        4: "START",
        5: "FAIL",
        6: "START",
        10: "COMPLETE",
    }
    pairs = lineage.pair_stage_events(
        make_events(
            spark,
            *(
                ("gold", str(hour), event_type, hour)
                for hour, event_type in event_types.items()
            ),
        )
    )
    expected = [
        ("0", None, "UNFINISHED"),
        ("1", "2", "COMPLETE"),
        ("4", "5", "FAIL"),
        ("6", "10", "COMPLETE"),
    ]
    assert_rows_equal(pairs.select("start_run_id", "end_run_id", "outcome"), expected)
    assert_rows_equal(
        lineage.compute_stage_health(pairs),
        [("gold", at().date(), 2, 1, 1, 1 / 3, 2.5 * 3600, 4.0 * 3600)],
    )


def test_gate_bypass_detection_uses_latest_gate_event(spark):
    gate_events = [
        ("quality_gate", "g", event_type, hour)
        for event_type, hour in (("COMPLETE", 2), ("START", 4), ("FAIL", 6))
    ]
    start_events = [("gold", f"at {hour}", "START", hour) for hour in (1, 2, 3, 5, 7)]
    bypasses = lineage.find_gate_bypasses(
        make_events(
            spark, *gate_events, *start_events, ("ingestion", "unguarded", "START", 8)
        )
    )
    expected = [("at 1", None, None), ("at 5", "START", at(4)), ("at 7", "FAIL", at(6))]
    assert_rows_equal(bypasses.select("run_id", "gate_state", "gate_time"), expected)


def test_ranking_metrics(spark):
    labels = frame(
        spark,
        RELEVANCE_LABEL_SCHEMA,
        [(1, 1, 1), (1, 1, 3), (1, 2, 0), (1, 3, 2), (1, 4, 1), (1, 99, 3)],
    )
    relevant_pairs = evaluation.get_relevant_pairs(
        labels, spark.range(9).toDF("chunk_id")
    )
    hits = frame(
        spark,
        "by string, query_id long, hit_rank int, chunk_id long",
        [("a", 1, 1, 2), ("a", 1, 2, 4), ("a", 1, 3, 1)],
    )
    questions = frame(spark, "query_id long, question string", [(1, "pump"), (2, None)])
    ndcg = (1 / math.log2(3) + 3 / 2) / (3 + 2 / math.log2(3) + 1 / 2)
    metrics = evaluation.compute_ranking_metrics(
        hits, questions, relevant_pairs, "by", ["a", "b"]
    )
    assert_rows_equal(metrics, [(1, "a", 0.4, 0.5, ndcg), (1, "b", 0.0, 0.0, 0.0)])


@pytest.fixture
def short_chunk_is_relevant(tmp_path):
    """Write datasets where, without length normalization, a long chunk outranks the relevant one on term frequency."""
    texts = ["pump pump " + "and more " * 9, "pump", "one", "two", "three"]
    return write_datasets(
        tmp_path,
        stored_chunks=[
            (chunk_id, "guide", 0, text, None) for chunk_id, text in enumerate(texts)
        ],
        user_questions=[(1, "pump", None)],
        relevance_labels=[(1, 1, 2)],
    )


def test_bm25_tuning_selects_params_that_rank_relevant_chunk_first(
    spark, short_chunk_is_relevant
):
    grid_results = search.tune_bm25(
        spark, short_chunk_is_relevant, [1.0, 2.0], [0.0, 1.0]
    )
    rank_2_ndcg = 1 / math.log2(3)
    assert_rows_equal(
        grid_results,
        [
            (1, 0, rank_2_ndcg, False),
            (1, 1, 1.0, True),
            (2, 0, rank_2_ndcg, False),
            (2, 1, 1.0, False),
        ],
    )


def test_retrieval_quality_is_computed_per_retriever(spark, short_chunk_is_relevant):
    expected = [
        (1, "bm25", 0.2, 1.0, 1.0),
        (1, "dense", 0.0, 0.0, 0.0),
        (1, "hybrid", 0.2, 1.0, 1.0),
    ]
    assert_rows_equal(
        search.retrieval_quality(spark, short_chunk_is_relevant), expected
    )
