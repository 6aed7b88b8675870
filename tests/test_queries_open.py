"""Test queries with no SQL equivalent against brute-force references, error bounds, or accuracy on held-out data."""

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    data_dir,
    read_dataset_rows,
    run_queries,
    run_sql,
    collect_tuples,
)
from wattlake.queries import consumption, documents, learning, runs, search, streams
from wattlake.queries.lakehouse import DEFAULT_CUTOFF
from wattlake.queries.shared_sql import CLEAN_CTES, SILVER_CTE, utc_date

QUERIES = (
    search.approx_related_chunks,
    search.approx_dense_top_k,
    streams.stream_index_documents,
    documents.refresh_document_index,
    documents.answer_questions_job,
    documents.chunk_documents,
    documents.corpus_counts,
    documents.embed_with_model,
    documents.index_documents_job,
    documents.search_documents,
    search.approx_bm25_top_k,
    search.vector_index_cells,
    search.reembed_store_job,
    consumption.approx_active_meters,
    consumption.approx_consumption_quantiles,
    learning.consumption_anomalies,
    learning.forecast_building_load,
    learning.load_profile_clusters,
    learning.train_reranker,
    learning.train_text_encoder,
    runs.audited_stages,
    runs.publish_audit_log_job,
    runs.export_run_events,
)


@dataclass
class QueryRun:
    folder: str
    results: dict
    has_patterns: bool

    def table(self, query):
        return self.results[query].result()

    def rows(self, query) -> list[dict]:
        return self.table(query).to_pylist()

    def given(self, name: str) -> list[dict]:
        return read_dataset_rows(self.folder, name)

    def sql(self, statement: str) -> list[tuple]:
        return collect_tuples(run_sql(self.folder, statement))

    def chunks(self) -> dict:
        return brute_force.chunk_documents(self.given("guide_docs"))

    def questions(self) -> dict:
        return {
            row["query_id"]: row["question"]
            for row in self.given("user_questions")
            if row["question"] is not None
        }


@pytest.fixture(scope="module", params=["sample", "odd"])
def trial(request, spark, cramped, odd_dir):
    """Run all queries on one dataset. The edge-case ("odd") rows are random, so only the sample has learnable signal."""
    session, input_dir = (
        (spark, data_dir("sf0.01")) if request.param == "sample" else (cramped, odd_dir)
    )
    return QueryRun(
        input_dir,
        run_queries(session, input_dir, QUERIES),
        has_patterns=request.param == "sample",
    )


def group_rows(rows, key: str, order: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]):
        groups[row[key]].append(row)
    return groups


def chunk_key(row: dict) -> tuple:
    return row["doc_id"], row["page"], row["chunk_no"]


def test_empty_datasets_return_empty_results(spark, empty_dir):
    row_counts = {
        query: future.result().num_rows
        for query, future in run_queries(spark, empty_dir, QUERIES).items()
    }
    audit_event_counts = {runs.audited_stages: 8, runs.publish_audit_log_job: 8}
    assert {
        query: count for query, count in row_counts.items() if count
    } == audit_event_counts


def test_chunks_match_reference(trial):
    assert_rows_equal(
        trial.table(documents.chunk_documents),
        [(*key, text) for key, text in trial.chunks().items()],
    )


def test_corpus_counts(trial):
    expected = []
    for row in trial.given("guide_docs"):
        pages, chunks = (
            row["body"].split("\f") if row["body"] else []
        ), brute_force.chunk_documents([row])
        empty_page_count = len(pages) - len({page for _, page, _ in chunks})
        char_counts = sum(map(len, pages)), sum(map(len, chunks.values()))
        expected.append(
            (
                row["doc_id"],
                row["file_path"],
                len(pages),
                len(chunks),
                empty_page_count,
                *char_counts,
            )
        )
    assert_rows_equal(trial.table(documents.corpus_counts), expected)


def test_index_has_discriminative_unit_embedding_per_chunk(trial):
    rows = sorted(trial.rows(documents.index_documents_job), key=chunk_key)
    assert [(chunk_key(row), row["chunk_text"]) for row in rows] == sorted(
        trial.chunks().items()
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-3)
    texts = {row["chunk_text"] for row in rows}
    assert len({(row["chunk_text"], *row["embedding"]) for row in rows}) == len(texts)
    assert len(np.unique(vectors, axis=0)) >= 0.95 * len(texts)
    if trial.has_patterns:
        cosines = vectors @ vectors.T
        doc_ids = np.array([row["doc_id"] for row in rows])
        adjacent_cosines = [
            cosines[i, i - 1] for i, row in enumerate(rows) if row["chunk_no"]
        ]
        assert (
            np.mean(adjacent_cosines)
            > cosines[doc_ids[:, None] != doc_ids].mean() + 0.03
        )


def test_embedding_job_covers_chunks_and_questions(trial):
    by_kind = group_rows(trial.rows(documents.embed_with_model), "kind", "text")
    indexed = {
        chunk_key(row): row["embedding"]
        for row in trial.rows(documents.index_documents_job)
    }
    assert {chunk_key(row): row["embedding"] for row in by_kind["chunk"]} == indexed
    assert {
        row["query_id"]: row["text"] for row in by_kind["question"]
    } == trial.questions()


def test_index_refresh_reports_changes_per_path(trial):
    docs = trial.given("guide_docs")
    previous_docs = brute_force.get_latest_documents(
        [row for row in docs if row["loaded_at"] < DEFAULT_CUTOFF]
    )
    expected = []
    for path, doc in brute_force.get_latest_documents(docs).items():
        old_chunks = list(
            brute_force.chunk_documents(
                [previous_docs[path]] if path in previous_docs else []
            ).values()
        )
        new_chunks = list(brute_force.chunk_documents([doc]).values())
        change_type = (
            "added"
            if path not in previous_docs
            else "kept" if previous_docs[path] == doc else "replaced"
        )
        expected.append(
            (
                path,
                doc["doc_id"],
                change_type,
                len(old_chunks),
                len(new_chunks),
                sum(text in old_chunks for text in new_chunks),
            )
        )
    assert_rows_equal(trial.table(documents.refresh_document_index), expected)


def test_streaming_index_contains_latest_document_versions(trial):
    expected = [
        (path, page, chunk_no, doc_id, text)
        for path, doc in brute_force.get_latest_documents(
            trial.given("guide_docs")
        ).items()
        for (doc_id, page, chunk_no), text in brute_force.chunk_documents([doc]).items()
    ]
    assert_rows_equal(trial.table(streams.stream_index_documents), expected)


def test_document_search(trial):
    bm25 = brute_force.BM25Scorer(trial.chunks())
    expected = []
    for query_id, question in trial.questions().items():
        top_hit_by_doc = {}
        for key, score in sorted(
            bm25.of_matching(question).items(),
            key=lambda hit: (-round(hit[1], 6), hit[0]),
        ):
            top_hit_by_doc.setdefault(key[0], (*key, score))
        expected += [
            (query_id, rank, *hit)
            for rank, hit in enumerate(list(top_hit_by_doc.values())[:5], start=1)
        ]
    assert_rows_equal(trial.table(documents.search_documents), expected)


def test_answers_cite_existing_relevant_chunks(trial):
    chunks = trial.chunks()
    questions = trial.questions()
    citations = group_rows(
        trial.rows(documents.answer_questions_job), "query_id", "source_no"
    )
    assert citations.keys() == questions.keys()
    doc_freq = Counter(
        token for text in chunks.values() for token in set(text.lower().split())
    )
    answers, is_relevant = {}, []
    for query_id, rows in citations.items():
        assert [row["source_no"] for row in rows] == [1, 2, 3] and len(
            set(map(chunk_key, rows))
        ) == 3
        quotes = [
            f"[Source {row['source_no']} | page {row['page']}]\n{chunks[chunk_key(row)]}"
            for row in rows
        ]
        (answer,) = {row["answer"] for row in rows}
        assert (
            f"{questions[query_id]}\n\nRelevant information:\n" + "\n\n".join(quotes)
            in answer
        )
        assert answers.setdefault(questions[query_id], answer) == answer
        if rare_tokens := {
            token
            for token in questions[query_id].lower().split()
            if 0 < doc_freq[token] < len(chunks) / 10
        }:
            is_relevant.append(
                any(
                    rare_tokens & set(row["chunk_text"].lower().split()) for row in rows
                )
            )
    assert not trial.has_patterns or np.mean(is_relevant) >= 0.75


def test_approx_bm25_meets_recall_threshold(trial):
    texts = {row["chunk_id"]: row["chunk_text"] for row in trial.given("stored_chunks")}
    bm25 = brute_force.BM25Scorer(texts)
    hits_by_query = group_rows(
        trial.rows(search.approx_bm25_top_k), "query_id", "hit_rank"
    )
    assert hits_by_query.keys() == trial.questions().keys()
    in_exact_top_k = []
    for query_id, question in trial.questions().items():
        scores, hits = bm25.of_matching(question), hits_by_query[query_id]
        assert len({hit["chunk_id"] for hit in hits}) == 5
        assert hits == sorted(
            hits, key=lambda hit: (-round(hit["score"], 6), hit["chunk_id"])
        )
        assert [hit["score"] for hit in hits] == pytest.approx(
            [scores[hit["chunk_id"]] for hit in hits]
        )
        in_exact_top_k += [
            hit["score"] >= sorted(scores[key] for key in texts)[-5] - 1e-6
            for hit in hits
        ]
    assert np.mean(in_exact_top_k) >= 0.95


@pytest.mark.parametrize(
    "query, asking, asker, found, recall",
    [
        (search.approx_dense_top_k, "user_questions", "query_id", "chunk_id", 0.9),
        (search.approx_related_chunks, "stored_chunks", "chunk_id", "related_id", 0.8),
    ],
)
def test_ann_search_meets_recall_threshold(trial, query, asking, asker, found, recall):
    chunk_vectors = brute_force.get_valid_vectors(
        trial.given("stored_chunks"), "chunk_id"
    )
    query_vectors = brute_force.get_valid_vectors(trial.given(asking), asker)
    hits_by_query = group_rows(trial.rows(query), asker, "hit_rank")
    assert hits_by_query.keys() == query_vectors.keys()
    matrix = np.array(list(chunk_vectors.values()))
    in_exact_top_k = []
    for query_id, hits in hits_by_query.items():
        distances = dict(
            zip(chunk_vectors, ((matrix - query_vectors[query_id]) ** 2).sum(axis=1))
        )
        if asking == "stored_chunks":
            del distances[query_id]
        assert [hit["hit_rank"] for hit in hits] == [1, 2, 3, 4, 5] and len(
            {hit[found] for hit in hits}
        ) == 5
        assert hits == sorted(
            hits, key=lambda hit: (round(hit["distance"], 6), hit[found])
        )
        assert [hit["distance"] for hit in hits] == pytest.approx(
            [distances[hit[found]] for hit in hits]
        )
        in_exact_top_k += [
            hit["distance"] <= sorted(distances.values())[4] + 1e-6 for hit in hits
        ]
    assert np.mean(in_exact_top_k) >= recall


def assert_converged_and_get_distances(
    points: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    assert set(labels) == set(range(min(k, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.97
    return assigned_distances


def test_vector_index_cells_converge(trial):
    chunk_vectors = brute_force.get_valid_vectors(
        trial.given("stored_chunks"), "chunk_id"
    )
    rows = trial.rows(search.vector_index_cells)
    assert sorted(row["chunk_id"] for row in rows) == sorted(chunk_vectors)
    points = np.array([chunk_vectors[row["chunk_id"]] for row in rows])
    cells = np.array([row["cell_no"] for row in rows])
    assert [row["distance"] for row in rows] == pytest.approx(
        assert_converged_and_get_distances(points, cells, 16)
    )


def test_load_profile_clusters_converge(trial):
    bucket_expr = "epoch_us(reading_ts) // 21600000000 % 4"
    mean_exprs = ", ".join(
        f"avg(consumption_kwh) FILTER ({bucket_expr} = {bucket})" for bucket in range(4)
    )
    all_profiles = trial.sql(
        f"WITH {CLEAN_CTES} SELECT meter_id, {mean_exprs} FROM clean GROUP BY 1"
    )
    complete_profiles = [row for row in all_profiles if None not in row]
    actual = trial.table(learning.load_profile_clusters)
    assert_rows_equal(
        actual.drop("cluster_no"),
        [
            (meter, *(np.array(means) / sum(means)))
            for meter, *means in complete_profiles
        ],
    )
    assert_converged_and_get_distances(
        np.array([row[1:5] for row in collect_tuples(actual)]),
        actual["cluster_no"].to_numpy(),
        5,
    )


def test_approx_quantiles_are_within_rank_error_bound(trial):
    values_by_building = dict(
        trial.sql(
            f"WITH {CLEAN_CTES} SELECT building, list_sort(list(consumption_kwh)) FROM clean GROUP BY 1"
        )
    )
    rows = collect_tuples(trial.table(consumption.approx_consumption_quantiles))
    assert {row[:2] for row in rows} == {
        (building, len(values)) for building, values in values_by_building.items()
    }
    for building, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = (
                np.flatnonzero(np.array(values_by_building[building]) == estimate) + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_approx_active_meters_are_close_to_exact_counts(trial):
    exact_counts = trial.sql(
        f"""SELECT kind, date_trunc(kind, {utc_date("ingested_at")})::DATE, count(*), count(DISTINCT meter_id),
          count(DISTINCT (meter_id, reading_ts))
        FROM meter_readings, (VALUES ('day'), ('week')) kinds(kind)
        WHERE meter_id <> '' AND reading_ts IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    for actual, expected in zip(
        sorted(collect_tuples(trial.table(consumption.approx_active_meters))),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.03
        )


def total_absolute_error(
    rows: list[dict], prediction_col: str, actual_col: str
) -> float:
    return sum(
        abs(row[prediction_col] - row[actual_col])
        for row in rows
        if row[actual_col] is not None
    )


def test_forecast_outperforms_mean_baseline(trial):
    expected = trial.sql(f"""WITH {CLEAN_CTES},
        daily AS (
          SELECT building, {utc_date("reading_ts")} AS day, sum(consumption_kwh) AS kwh FROM clean GROUP BY ALL
        ),
        past AS (SELECT building, avg(kwh) AS mean FROM daily WHERE day < '2026-03-09' GROUP BY 1)
        SELECT building, day, kwh, mean FROM (SELECT *, DATE '2026-03-09' + unnest(range(7))::INT AS day FROM past)
        LEFT JOIN daily USING (building, day)""")
    assert_rows_equal(
        trial.table(learning.forecast_building_load).drop("forecast_kwh"), expected
    )
    rows = trial.rows(learning.forecast_building_load)
    assert all(0 <= row["forecast_kwh"] < math.inf for row in rows)
    if trial.has_patterns:
        assert total_absolute_error(
            rows, "forecast_kwh", "actual_kwh"
        ) < total_absolute_error(rows, "baseline_kwh", "actual_kwh")


def test_anomaly_model_outperforms_mean_baseline(trial):
    expected = trial.sql(
        f"""WITH {CLEAN_CTES} SELECT seq, meter_id, reading_ts, consumption_kwh,
          avg(consumption_kwh) FILTER (reading_ts < '2026-03-09 00:00:00Z') OVER (PARTITION BY meter_id) AS mean
        FROM clean QUALIFY reading_ts >= '2026-03-09 00:00:00Z' AND mean IS NOT NULL"""
    )
    assert_rows_equal(
        trial.table(learning.consumption_anomalies).drop(
            ["expected_kwh", "is_anomaly"]
        ),
        expected,
    )
    rows = trial.rows(learning.consumption_anomalies)
    assert all(0 < row["expected_kwh"] < math.inf for row in rows)
    assert all(
        row["is_anomaly"] == (row["consumption_kwh"] > 3 * row["expected_kwh"])
        for row in rows
    )
    if trial.has_patterns:
        model_error, baseline_error = (
            total_absolute_error(rows, name, "consumption_kwh")
            for name in ("expected_kwh", "baseline_kwh")
        )
        assert model_error <= 0.7 * baseline_error


def test_reranker_predicts_grades_for_held_out_questions(trial):
    actual = trial.table(learning.train_reranker)
    expected = trial.sql(
        """SELECT query_id, chunk_id, avg(grade) FROM relevance_labels SEMI JOIN user_questions USING (query_id)
        SEMI JOIN stored_chunks USING (chunk_id) WHERE grade IS NOT NULL GROUP BY ALL"""
    )
    assert_rows_equal(actual.drop("score"), expected)
    scores = actual["score"].to_numpy()
    grades = actual["mean_grade"].to_numpy()
    assert np.isfinite(scores).all()
    assert (
        not trial.has_patterns or np.mean((scores - grades) ** 2) <= 0.8 * grades.var()
    )


def test_learned_encoder_approximates_held_out_embeddings(trial):
    question_vectors = brute_force.get_valid_vectors(
        trial.given("user_questions"), "query_id"
    )
    rows = trial.rows(learning.train_text_encoder)
    assert sorted(row["query_id"] for row in rows) == sorted(trial.questions())
    for row in rows:
        learned = np.array(row["learned_embedding"])
        stored = question_vectors.get(row["query_id"], np.zeros(1))
        assert np.isfinite(learned).sum() == 384 and row["has_stored"] == stored.any()
        assert row["cosine"] == (
            pytest.approx(learned @ stored / np.linalg.norm(stored), abs=1e-6)
            if stored.any()
            else None
        )
    assert (
        not trial.has_patterns
        or np.mean([row["cosine"] for row in rows if row["has_stored"]]) >= 0.4
    )


def test_audit_log_shows_quality_gate_blocking_gold(trial):
    ((screened_count, building_count, unscreened_count),) = trial.sql(
        f"""WITH {SILVER_CTE} SELECT count(*), count(DISTINCT building), (SELECT count(*) FROM silver) FROM silver
        WHERE meter_id <> '' AND NOT isnan(consumption_kwh)"""
    )
    events = sorted(
        collect_tuples(trial.table(runs.audited_stages)), key=lambda event: event[-1]
    )
    assert [event[:4] for event in events[1::2]] == [
        ("screened", "bronze_silver", "COMPLETE", screened_count),
        ("screened", "quality_gate", "COMPLETE", screened_count),
        ("screened", "gold", "COMPLETE", building_count),
        ("unscreened", "bronze_silver", "COMPLETE", unscreened_count),
        ("unscreened", "quality_gate", "FAIL", None),
    ]
    assert [start[:5] for start in events[::2]] == [
        (*end[:2], "START", None, end[4]) for end in events[1::2]
    ]
    assert len({event[4] for event in events}) == 5


def test_exported_events_round_trip_all_logged_fields(trial):
    exported = [
        json.loads(row["run_event"]) for row in trial.rows(runs.export_run_events)
    ]
    parsed_rows = [
        (
            e["run"]["runId"],
            e["eventType"],
            datetime.fromisoformat(e["eventTime"]),
            *e["job"].values(),
            e["producer"],
        )
        for e in exported
    ]
    assert sorted(parsed_rows) == sorted(
        {tuple(row.values()) for row in trial.given("lineage_events")}
    )


def test_audit_events_are_published_exactly_once_by_next_export(trial):
    key_cols = ["job_namespace", "job_name", "event_type"]
    assert_rows_equal(
        trial.table(runs.publish_audit_log_job).select(key_cols),
        collect_tuples(trial.table(runs.audited_stages).select(key_cols)),
    )
    for row in trial.rows(runs.publish_audit_log_job):
        message = json.loads(row["event_json"])
        assert (
            row["export_no"] == {"screened": 1, "unscreened": 2}[row["job_namespace"]]
        )
        assert (row["run_id"], row["event_time"]) == (
            message["run"]["runId"],
            datetime.fromisoformat(message["eventTime"]),
        )


def test_reembedded_store_has_deduplicated_chunks_with_discriminative_embeddings(trial):
    ids_by_content = defaultdict(list)
    for row in trial.given("stored_chunks"):
        if (row["chunk_text"] or "").split():
            ids_by_content[row["source_path"], row["page"], row["chunk_text"]].append(
                row["chunk_id"]
            )
    store = trial.table(search.reembed_store_job)
    assert_rows_equal(
        store.drop_columns("embedding"),
        [(max(ids), *content, len(ids)) for content, ids in ids_by_content.items()],
    )

    vectors = np.array(store["embedding"].to_pylist())
    sources = np.array(store["source_path"].to_pylist())
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-4)
    assert len(np.unique(vectors, axis=0)) == len(
        {text for _, _, text in ids_by_content}
    )
    if trial.has_patterns:
        cosines = vectors @ vectors.T
        same_source = sources[:, None] == sources
        assert (
            cosines[same_source & ~np.eye(len(sources), dtype=bool)].mean()
            > cosines[~same_source].mean() + 0.02
        )
