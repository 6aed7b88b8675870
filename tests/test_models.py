import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, frame, collect_tuples
from wattlake.errors import MissingInputError
from wattlake.models import load, pretrained
from wattlake.models.encoders import LearnedEncoder, hashing_encoder
from wattlake.models.reranker import train_scorer
from wattlake.operators.rerank import rerank_hits
from wattlake.queries.consumption import clean_readings
from wattlake.schemas import READING_SCHEMA
from wattlake.sources.datasets import read_dataset


def test_encoder_returns_null_for_null_text(spark):
    texts = frame(
        spark, "text string", [("Pump",), (None,), ("pump",), ("",)]
    ).repartition(4)
    vectors = dict(collect_tuples(texts.select("text", hashing_encoder(F.col("text")))))
    assert vectors[None] is None and np.linalg.norm(vectors[""]) == pytest.approx(1)
    assert (
        vectors["Pump"] != vectors["pump"]
        and np.dot(vectors["Pump"], vectors["pump"]) > 0.99
    )


def test_resolves_saved_encoder_by_path(spark, tmp_path):
    path = str(tmp_path / "encoder.npz")
    LearnedEncoder(
        ["pump", "倉庫"], np.array([[3.0, 0.0], [0.0, 2.0], [0.0, 0.0]])
    ).save(spark, path)
    vector = (
        spark.range(1)
        .select(pretrained.resolve_encoder(spark, path)(F.lit("Pump? 倉庫 倉庫 other")))
        .first()[0]
    )
    assert vector == pytest.approx([0.6, 0.8])
    with pytest.raises(MissingInputError, match="model.onnx"):
        pretrained.resolve_encoder(spark, str(tmp_path))


def test_learned_encoder_distinguishes_rare_and_unseen_tokens(spark):
    rows = [(f"the of rare{i}", np.eye(8)[i].tolist()) for i in range(8)] * 20
    encoder = LearnedEncoder.fit(
        frame(spark, "chunk_text string, embedding array<float>", rows),
        own_features=2,
        size=8,
    )
    texts = frame(
        spark,
        "text string",
        zip([*(f"rare{i}" for i in range(8)), "unseen", "unheard"]),
    )
    vectors = np.array(
        [vector for (vector,) in collect_tuples(texts.select(encoder(F.col("text"))))]
    )
    assert sorted(encoder.vocabulary) == ["of", "the"] and list(
        vectors[:8].argmax(axis=1)
    ) == list(range(8))
    assert (
        np.linalg.norm(vectors, axis=1) == pytest.approx(1)
        and len(np.unique(vectors, axis=0)) == 10
    )


def test_held_out_scores_have_no_label_leakage(spark, odd_dir, tmp_path):
    dataset_names = (
        "relevance_labels",
        "retriever_hits",
        "user_questions",
        "stored_chunks",
    )
    labels, hits, *text_dfs = (
        read_dataset(spark, odd_dir, name) for name in dataset_names
    )
    scorer, held_out = train_scorer(labels, *text_dfs)
    _, relabeled = train_scorer(
        labels.withColumn("grade", F.expr("if(query_id = 4, grade + 50, grade)")),
        *text_dfs,
    )
    before, after = (
        scored.withColumn("score", F.round("score", 6))
        for scored in (held_out, relabeled)
    )
    assert_rows_equal(
        *(
            scored.filter("query_id = 4").drop("mean_grade")
            for scored in (after, before)
        )
    )

    scorer.save(spark, str(tmp_path / "scorer.json"))
    reranked = rerank_hits(
        hits, *text_dfs, pretrained.resolve_scorer(spark, str(tmp_path / "scorer.json"))
    )
    scores = reranked.toArrow()["score"].to_numpy()
    assert np.isfinite(scores).all() and scores.std() > 0


def test_forecast_ignores_readings_at_or_after_cutoff(spark, odd_dir):
    readings = clean_readings(spark, odd_dir)
    cutoff = at(days=7)
    with_future, without_future = (
        load.forecast_buildings(df, cutoff.date()).drop("actual_kwh")
        for df in (readings, readings.filter(F.col("reading_ts") < cutoff))
    )
    assert_rows_equal(with_future, collect_tuples(without_future))


def test_forecast_uses_full_reading_history(spark):
    last_friday = ("M1", "Hall", 5.0, at(days=-3))
    old_sunday = ("M1", "Hall", 2.0, at(days=-701))
    forecast = load.forecast_buildings(
        frame(spark, READING_SCHEMA, [last_friday, old_sunday]), at().date()
    )
    assert_rows_equal(forecast.groupBy("forecast_kwh").count(), [(5.0, 5), (2.0, 2)])


@pytest.fixture
def tokenizer():
    """Return a word-level tokenizer with a three-token vocabulary and a maximum sequence length of two."""
    tokenizers = pytest.importorskip("tokenizers")
    word_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "pump": 1, "valve": 2}, unk_token="?")
    )
    word_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    word_tokenizer.enable_truncation(2)
    return word_tokenizer


def test_onnx_model_pools_all_windows_and_ignores_padding(tokenizer):
    model = pretrained.OnnxModel(
        tokenizer, lambda inputs: np.eye(3, dtype=np.float32)[inputs["input_ids"]]
    )
    vectors = model.embed(["pump " * 45 + "valve " * 60, "valve", ""])
    assert vectors == pytest.approx(np.array([[0, 0.6, 0.8], [0, 0, 1], [0, 0, 0]]))


def test_onnx_model_scores_pair_by_max_window_score(tokenizer):
    model = pretrained.OnnxModel(
        tokenizer, lambda inputs: inputs["input_ids"].sum(axis=1, keepdims=True)
    )
    assert list(
        model.score(
            [("pump", "a b c d e valve"), ("a b c valve", "a b valve"), ("a", "b")]
        )
    ) == [3, 4, 0]


def test_onnx_models_do_not_truncate_long_texts(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    models = pytest.importorskip("tests.onnx_models")
    vocab_and_vectors = ["pump", "valve"], np.array([[0, 1.0, 0], [0, 0, 1.0]])
    encoder = pretrained.resolve_encoder(
        spark,
        models.write_model(
            tmp_path / "one", *vocab_and_vectors, models.sentence_network
        ),
    )
    scorer = pretrained.resolve_scorer(
        spark,
        models.write_model(tmp_path / "two", *vocab_and_vectors, models.pair_network),
    )
    texts = frame(spark, "text string", [("Pump " * 900 + "valve " * 1200,)])
    vector, score = texts.select(
        encoder(F.col("text")), scorer.score(F.lit("valve"), F.col("text"))
    ).first()
    assert vector == pytest.approx([0, 0.6, 0.8], abs=1e-4) and score == pytest.approx(
        1
    )


def test_sentence_transformers_models_do_not_truncate_long_texts(spark, tmp_path):
    # Stub sentence_transformers with models that only detect a keyword near the start of their input.
    stub_source = """
        import numpy as np

        class SentenceTransformer(str):
            def encode(self, texts):
                return np.array([[self in text[:500], 0.0] for text in texts])

        class CrossEncoder(str):
            def predict(self, pairs):
                return np.array([(self in left[:500]) + 2.0 * (self in right[:500]) for left, right in pairs])
    """
    (tmp_path / "sentence_transformers.py").write_text(textwrap.dedent(stub_source))
    spark.sparkContext.addPyFile(str(tmp_path / "sentence_transformers.py"))
    texts = frame(
        spark, "text string", [("other " * 300 + "needle",), ("other",)]
    ).coalesce(1)
    text_col = F.col("text")
    encoder = pretrained.resolve_encoder(spark, "needle")
    scorer = pretrained.resolve_scorer(spark, "needle")
    assert_rows_equal(texts.select(encoder(text_col)), [([1.0, 0.0],), ([0.0, 0.0],)])
    assert_rows_equal(texts.select(scorer.score(text_col, text_col)), [(3.0,), (0.0,)])
