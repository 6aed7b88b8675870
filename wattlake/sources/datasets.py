"""Read input datasets with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattlake.errors import MissingInputError
from wattlake.schemas import DATASET_SCHEMAS
from wattlake.session import get_parallelism
from wattlake.sources import files

_PLAIN_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")

# Below _MIN_TASK_BYTES a task is not worth its overhead; above _SPLIT_BYTES per task, file splits keep the cores busy.
_MIN_TASK_BYTES = 128 * 1024
_SPLIT_BYTES = 4 * 1024 * 1024


def read_input(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    file_format: str = "parquet",
    spread: bool = False,
) -> DataFrame:
    """Read a file, directory or table (such as Delta) with an explicit schema.

    Set ``spread`` for expensive per-row work such as parsing or chunking: an input too small to be split across
    all cores is repartitioned by its first column (its ID). Large inputs are never shuffled.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"there is no input at {path}")
    if file_format not in _PLAIN_FILE_FORMATS:
        return spark.read.format(file_format).load(path).to(StructType.fromDDL(schema))
    df = spark.read.format(file_format).schema(schema).load(path)
    if spread:
        size_bytes = files.size_in_bytes(spark, path)
        num_partitions = min(get_parallelism(spark), size_bytes // _MIN_TASK_BYTES)
        if num_partitions > 1 and size_bytes < num_partitions * _SPLIT_BYTES:
            return df.repartition(num_partitions, df.columns[0])
    return df


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a standard dataset from ``{data_dir}/{name}.parquet``."""
    return read_input(
        spark, f"{data_dir}/{name}.parquet", DATASET_SCHEMAS[name], spread=spread
    )
