"""Helpers for streaming a partition's rows through Python in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_UNPACK_BATCH_ROWS = 512
_OUTPUT_BATCH_ITEMS = 2_000_000
_ITEMS_PER_ROW = 200


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition. Input and output rows are tuples.

    Integer arrays are passed as NumPy arrays, so they must not contain nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_batches(transform(_to_rows(batches)), arrow_schema), schema
    )


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _UNPACK_BATCH_ROWS):
            yield from zip(
                *map(_to_values, batch.slice(start, _UNPACK_BATCH_ROWS).columns)
            )


def _to_values(column: pa.Array) -> list:
    if not (
        pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)
    ):
        return column.to_pylist()
    flat_values = column.values.to_numpy()
    return [
        flat_values[start:end] for start, end in pairwise(column.offsets.to_pylist())
    ]


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, estimated_size = [], 0
    for row in rows:
        buffer.append(row)
        estimated_size += _ITEMS_PER_ROW + sum(
            len(value)
            for value in row
            if isinstance(value, (str, bytes, list, np.ndarray))
        )
        if estimated_size >= _OUTPUT_BATCH_ITEMS:
            yield _to_batch(buffer, schema)
            buffer, estimated_size = [], 0
    if buffer:
        yield _to_batch(buffer, schema)


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type)
        for values, field in zip(zip(*rows), schema, strict=True)
    ]
    return pa.record_batch(columns, schema=schema)
