"""Sum fixed-size matrices over a DataFrame, the only distributed step needed for model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from wattlake.functions.vectors import from_matrix, to_matrix


def sum_matrices(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(batch)`` over all Arrow batches of a non-empty DataFrame.

    Each partition computes a partial sum, and a shuffle aggregates the partial sums by matrix row, so only one matrix
    is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"line": np.arange(len(total)), "values": from_matrix(total)}
            )

    matrix_rows = (
        df.mapInArrow(sum_partition, "line long, values array<double>")
        .groupBy("line")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"))
    )
    return to_matrix(matrix_rows.toArrow().sort_by("line")["values"])
