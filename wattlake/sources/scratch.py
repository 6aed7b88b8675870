"""Materialization of intermediate results in the shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import reduce
from operator import add
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from wattlake.errors import MissingInputError
from wattlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.wattlake.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_WORD_BYTES = 8
_MAX_INLINE_ROWS = 10_000
_run_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_block_broadcasts: ContextVar[list[Broadcast] | None] = ContextVar(
    "block_broadcasts", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise MissingInputError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _get_run_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _run_folders:
        _run_folders[scratch_root] = files.create_temporary_folder(spark, scratch_root)
    return _run_folders[scratch_root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when the enclosing ``scratch_block`` or application exits."""
    return (
        f"{_block_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Release the block's scratch files and broadcasts on exit, so that long-running jobs do not leak them."""
    with files.passing_folder(spark, _get_run_folder(spark)) as folder:
        broadcasts = []
        folder_token = _block_folder.set(folder)
        broadcasts_token = _block_broadcasts.set(broadcasts)
        try:
            yield
        finally:
            _block_folder.reset(folder_token)
            _block_broadcasts.reset(broadcasts_token)
            for broadcast in broadcasts:
                broadcast.destroy()


def create_scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value until the enclosing ``scratch_block`` or application exits. The caller must check its size."""
    broadcast = spark.sparkContext.broadcast(value)
    if (broadcasts := _block_broadcasts.get()) is not None:
        broadcasts.append(broadcast)
    return broadcast


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame, with the row count and size measured while it was written."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the broadcast limit."""
        return self.bytes <= get_broadcast_limit(self.frame.sparkSession)

    def derive(self, df: DataFrame, growth: int = 1) -> MaterializedFrame:
        """Wrap a transformation of this DataFrame that is known to be at most ``growth`` times its size.

        If it may have grown beyond the broadcast limit, it is materialized to measure its actual size.
        """
        estimated = MaterializedFrame(df, self.rows * growth, self.bytes * growth)
        return estimated if growth == 1 or estimated.is_small else materialize(df)

    def for_join(self, subset_df: DataFrame | None = None) -> DataFrame:
        """Return this DataFrame, or a ``subset_df`` no larger than it, with a broadcast hint if its size allows."""
        join_df = self.frame if subset_df is None else subset_df
        return F.broadcast(join_df) if self.is_small else join_df


FrameLike = DataFrame | MaterializedFrame


def materialize(rows: FrameLike, *columns: str) -> MaterializedFrame:
    """Compute a DataFrame, or at least the given ``columns``, once to truncate its lineage and measure its size."""
    if isinstance(rows, MaterializedFrame):
        return rows
    return _write_with_metrics(
        rows.select(*columns) if columns else rows,
        new_scratch_path(rows.sparkSession, "pinned"),
    )


def materialize_bounded(
    rows: DataFrame, max_rows: int, max_bytes: int
) -> MaterializedFrame:
    """Materialize a DataFrame with known size bounds, such as the top-k hits for each question.

    If the bounds are small, the rows are collected and inlined in later query plans to avoid a storage round trip.
    """
    spark = rows.sparkSession
    if max_rows > _MAX_INLINE_ROWS or max_bytes > get_broadcast_limit(spark):
        return materialize(rows)
    arrow_table = rows.toArrow()
    return MaterializedFrame(
        spark.createDataFrame(arrow_table, rows.schema), arrow_table.num_rows, max_bytes
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> MaterializedFrame:
    """Materialize the result of ``compute`` and release the scratch space used by its intermediate steps."""
    path = new_scratch_path(spark, "pinned")
    with scratch_block(spark):
        return _write_with_metrics(compute(), path)


def _write_with_metrics(rows: DataFrame, path: str) -> MaterializedFrame:
    spark = rows.sparkSession
    row_bytes = reduce(
        add,
        (
            _estimate_memory_bytes(rows[field.name], field.dataType)
            for field in rows.schema
        ),
    )
    observation = Observation()
    rows.observe(
        observation,
        F.count("*").alias("rows"),
        F.sum(row_bytes + _WORD_BYTES).alias("bytes"),
    ).write.parquet(path)
    metrics = observation.get
    return MaterializedFrame(
        spark.read.schema(rows.schema).parquet(path),
        metrics["rows"],
        metrics["bytes"] or 0,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def as_dataframe(rows: FrameLike) -> DataFrame:
    """Unwrap a ``MaterializedFrame``, or return a plain DataFrame unchanged."""
    return rows.frame if isinstance(rows, MaterializedFrame) else rows


def _estimate_memory_bytes(column: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(word_bytes + F.octet_length(column), word_bytes)
    if isinstance(data_type, StructType):
        return reduce(
            add,
            (
                _estimate_memory_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.coalesce(word_bytes + word_bytes * F.array_size(column), word_bytes)
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            column,
            word_bytes,
            lambda acc, x: acc + _estimate_memory_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, word_bytes)
    return word_bytes
