"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlake.operators.skew import MIN_SLICE_ROWS_CONF
from wattlake.schemas import DATASET_SCHEMAS
from wattlake.sources.scratch import BROADCAST_SETTING

# Simulate a very large input: a few dozen rows count as a hot key and broadcasting is disabled.
LOW_MEMORY_CONF = {
    MIN_SLICE_ROWS_CONF: "16",
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(hours: float = 0, days: int = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2026-03-02 00:00 UTC (a Monday)."""
    return datetime(2026, 3, 2, tzinfo=UTC) + timedelta(
        days=days, hours=hours, microseconds=micros
    )


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_datasets(folder, **rows_by_dataset: Iterable[tuple]) -> str:
    """Write every dataset to ``folder`` as Parquet. Omitted datasets are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_dataset.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def read_dataset_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def run_queries(
    spark: SparkSession, folder: str, queries: Iterable[Callable]
) -> dict[Callable, Future]:
    """Run queries concurrently. Each future holds the query's result as an Arrow table, or its exception."""
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, folder).toArrow(), query
            )
            for query in queries
        }


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not _is_float(value)
    ]
    return non_float_keys, [f"{value:.6e}" for value in row if _is_float(value)]


def _is_float(value) -> bool:
    return isinstance(value, float)


def _values_match(left, right) -> bool:
    if _is_float(left) and _is_float(right):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, tolerating floating-point differences due to summation order."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left!r:.600} is not {right!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows where {len(expected_rows)} were expected"


def assert_matches_sql(actual: DataFrame | pa.Table, folder: str, sql: str) -> None:
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(folder, sql)
    assert actual_table.column_names == expected_table.column_names
    assert_rows_equal(actual_table, collect_tuples(expected_table))
