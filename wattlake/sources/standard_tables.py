"""Tables in standard formats that external tools can read given only the path and format."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.errors import MissingInputError
from wattlake.sources import files
from wattlake.sources.scratch import materialize
from wattlake.sources.tables import conform_to_schema

# Self-describing file formats, plus Delta, which also supports transactions.
_FILE_FORMATS = ("parquet", "orc", "avro")
FORMATS = (*_FILE_FORMATS, "delta")


class StandardTable:
    """A table written with Spark's DataFrameWriter. Write methods return the number of rows written.

    Delta overwrites are transactional and retain the old files. File formats are written to a sibling staging folder
    and swapped in when complete, so a failed write changes nothing and a write may read from the table itself.
    Scans running during the swap fail, and retried batches cannot be detected, so streaming jobs use ``Table``.
    Nothing is deleted; ``unused_folders`` lists the folders that a retention job can remove.
    """

    def __init__(self, spark: SparkSession, path: str, table_format: str = "parquet"):
        if table_format not in FORMATS:
            raise ValueError(
                f"the format of a table must be one of {', '.join(FORMATS)}"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self.format = table_format

    @property
    def schema(self) -> StructType:
        """The table schema, which is enforced on append."""
        return self.read().schema

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return files.exists(self.spark, self.path)

    def unused_folders(self) -> list[str]:
        """List the sibling folders that hold overwritten data or incomplete writes."""
        parent, _, prefix = self._beside().rpartition("/")
        return [
            f"{parent}/{name}" for name in files.list_names(self.spark, parent, prefix)
        ]

    def read(self) -> DataFrame:
        """Read the current table contents. The DataFrame is only valid until the next overwrite."""
        if not self.exists():
            raise MissingInputError(f"there is no table at {self.path}")
        return self.spark.read.load(self.path, self.format)

    def overwrite(
        self, df: DataFrame, *, check: Callable[[DataFrame], object] | None = None
    ) -> int:
        """Overwrite the data and schema. ``check`` validates the staged rows first and can raise to abort."""
        if self.format not in _FILE_FORMATS:
            materialized_df = materialize(df).frame
            if check:
                check(materialized_df)
            return self._write(materialized_df, self.path, "overwrite")
        staging_path = f"{self._beside()}{uuid.uuid4().hex}"
        row_count = self._write(df, staging_path, "error")
        if check:
            check(self.spark.read.load(staging_path, self.format))
        if self.exists():
            files.rename(self.spark, self.path, f"{staging_path}-replaced")
        files.rename(self.spark, staging_path, self.path)
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append rows, or raise ``SchemaConflictError`` and write nothing. The first write sets the schema."""
        return (
            self._write(conform_to_schema(df, self.schema), self.path, "append")
            if self.exists()
            else self.overwrite(df)
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        existing_df = self.read()
        return self.overwrite(
            conform_to_schema(transform(existing_df), existing_df.schema)
        )

    def _beside(self) -> str:
        return f"{files.qualify_path(self.spark, self.path)}.unused-"

    def _write(self, df: DataFrame, path: str, mode: str) -> int:
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.save(
            path, self.format, mode
        )
        return observation.get["rows"]
