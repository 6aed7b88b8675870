"""Validation and arithmetic for embedding columns, and conversion to and from NumPy matrices within tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.functions.numbers import safe_divide
from wattlake.schemas import EMBEDDING_SIZE


def is_valid_vector(vector: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Return whether a vector has exactly ``size`` non-null, finite elements. Never returns null."""
    is_complete = (F.size(vector) == size) & ~F.array_contains(
        vector, F.lit(math.nan).cast("float")
    )
    is_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(is_complete & is_finite, F.lit(False))


def is_zero_vector(vector: Column) -> Column:
    """Return whether every element of a valid vector is 0."""
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def is_valid_nonzero_vector(vector: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Return whether a vector is valid and not all zeros. Never returns null."""
    return is_valid_vector(vector, size) & ~is_zero_vector(vector)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a.cast("double") * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two valid vectors, or 0 if either is all zeros."""
    return safe_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )


def quantize_vector(vector: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Quantize a vector to int8 bytes, preserving only its direction, so it is cheap to replicate across many pairs.

    Returns null for invalid or zero vectors.
    """

    @F.arrow_udf("binary")
    def quantize(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(-1, size)
        rows = iter(
            np.rint(127 * (matrix / np.abs(matrix).max(axis=1, keepdims=True))).astype(
                np.int8
            )
        )
        return pa.array(
            [
                next(rows).tobytes() if valid else None
                for valid in vectors.is_valid().tolist()
            ],
            pa.binary(),
        )

    return quantize(F.when(is_valid_nonzero_vector(vector, size), vector))


def quantized_cosine(left: Column, right: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Compute the cosine similarity of two ``quantize_vector`` values to about three decimals, or null if either is null."""

    @F.arrow_udf("double")
    def compute_cosines(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        buffers = (
            b"".join(vectors.fill_null(b"\x01" * size).tolist())
            for vectors in (left_vectors, right_vectors)
        )
        left_matrix, right_matrix = (
            np.frombuffer(buffer, np.int8).reshape(-1, size).astype(np.float32)
            for buffer in buffers
        )
        similarities = np.einsum("ij,ij->i", left_matrix, right_matrix) / np.sqrt(
            squared_norms(left_matrix) * squared_norms(right_matrix)
        )
        return pc.if_else(
            pc.and_(left_vectors.is_valid(), right_vectors.is_valid()),
            similarities.astype(np.float64),
            None,
        )

    return compute_cosines(left, right)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix with one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices using a single matrix product."""
    distances = (-2.0 * left) @ right.T
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return distances


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)
