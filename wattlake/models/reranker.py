"""A pair scorer trained on human relevance grades, using ridge regression on text similarity features."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.errors import MissingInputError
from wattlake.functions.numbers import safe_divide
from wattlake.functions.text import jaccard_similarity, token_set
from wattlake.functions.vectors import dot, quantized_cosine, quantize_vector, to_matrix
from wattlake.models.sums import sum_matrices
from wattlake.operators.rerank import with_pair_inputs
from wattlake.sources import files
from wattlake.sources.scratch import materialize

# The grade is modeled as a piecewise linear function of cosine similarity, with knots at these points.
_COSINE_KNOTS = (-1.0, 0.15, 0.3, 0.45, 0.6)
_FEATURE_COUNT = 6 + len(_COSINE_KNOTS)


def _total_token_length(tokens: Column) -> Column:
    return F.length(F.array_join(tokens, ""))


def _build_features(question: Column, chunk: Column) -> Column:
    cosine = quantized_cosine(question.direction, chunk.direction)
    coverage = safe_divide(
        _total_token_length(F.array_intersect(chunk.tokens, question.tokens)),
        question.letters,
    )
    missing_embedding = cosine.isNull().cast("double")
    return F.array(
        F.lit(1.0),
        missing_embedding,
        coverage,
        missing_embedding * coverage,
        jaccard_similarity(question.tokens, chunk.tokens),
        F.log1p(F.size(chunk.tokens)),
        *(F.greatest(cosine - knot, F.lit(0.0)) for knot in _COSINE_KNOTS),
    )


@dataclass(frozen=True)
class LearnedScorer:
    """A reranking scorer that predicts a pair's relevance grade. Scores are finite even for null or invalid input."""

    weights: Sequence[float] = ()

    def prepare(self, text: Column, embedding: Column) -> Column:
        tokens = token_set(text)
        quantized = quantize_vector(embedding)
        return F.struct(
            tokens.alias("tokens"),
            _total_token_length(tokens).alias("letters"),
            quantized.alias("direction"),
        )

    def score(self, question: Column, chunk: Column) -> Column:
        return dot(_build_features(question, chunk), F.lit(list(self.weights)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorer to a new JSON file."""
        files.create_file(
            spark, path, json.dumps({"weights": list(self.weights)}).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedScorer:
        """Load a scorer written by ``save``."""
        if not files.exists(spark, path):
            raise MissingInputError(f"there is no scorer at {path}")
        return cls(**json.loads(files.read_bytes(spark, path)))


def train_scorer(
    labels: DataFrame,
    questions: DataFrame,
    chunks: DataFrame,
    num_folds: int = 10,
    ridge: float = 0.1,
) -> tuple[LearnedScorer, DataFrame]:
    """Fit a scorer on all graded pairs, and compute out-of-fold scores by cross-validation grouped by question.

    Questions are hashed into ``num_folds`` folds. A single pass accumulates the normal equations per fold, and each
    fold's model is solved from the sums of the other folds. Returns the model trained on all folds, and the pairs
    with their ``mean_grade`` and out-of-fold ``score``.
    """
    graded = (
        labels.dropna(subset="grade")
        .groupBy("query_id", "chunk_id")
        .agg(F.avg("grade").alias("mean_grade"))
    )
    examples = materialize(
        with_pair_inputs(graded, questions, chunks, LearnedScorer()).select(
            *graded.columns,
            F.pmod(F.xxhash64("query_id"), F.lit(num_folds)).cast("int").alias("fold"),
            _build_features(F.col("question_side"), F.col("chunk_side")).alias(
                "features"
            ),
        )
    )

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack(
            [to_matrix(batch["features"]), batch["mean_grade"].to_numpy()]
        )
        fold_matrices = (
            rows[batch["fold"].to_numpy() == fold] for fold in range(num_folds)
        )
        return np.array(
            [(matrix[:, :-1].T @ matrix).ravel() for matrix in fold_matrices]
        )

    def solve_ridge(fold_systems: np.ndarray) -> list[float]:
        system = fold_systems.sum(axis=0)
        return np.linalg.solve(
            system[:, :-1] + ridge * np.eye(_FEATURE_COUNT), system[:, -1]
        ).tolist()

    shape = (num_folds, _FEATURE_COUNT, _FEATURE_COUNT + 1)
    systems = (
        sum_matrices(examples.frame, compute_normal_equations).reshape(shape)
        if examples.rows
        else np.zeros(shape)
    )
    fold_weights = F.array(
        *(
            F.lit(solve_ridge(np.delete(systems, fold, axis=0)))
            for fold in range(num_folds)
        )
    )
    scored = examples.frame.select(
        *graded.columns,
        dot(F.col("features"), fold_weights[F.col("fold")]).alias("score"),
    )
    return LearnedScorer(solve_ridge(systems)), scored
